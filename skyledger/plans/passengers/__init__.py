"""Passenger identity, travel party and activity analyses. Agency placeholder ids count as regular passengers."""
