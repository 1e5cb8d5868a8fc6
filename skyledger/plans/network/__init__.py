"""Graph analyses of the city network formed by routes and flights."""
