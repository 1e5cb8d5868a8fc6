SELECT 11 AS id, departure_city AS response
FROM routes
GROUP BY departure_city
QUALIFY rank() OVER (ORDER BY count(DISTINCT arrival_city)) = 1
