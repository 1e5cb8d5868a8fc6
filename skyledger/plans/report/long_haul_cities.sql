SELECT 21 AS id, departure_city AS response
FROM (
  SELECT departure_city,
    duration_minutes(actual_duration) AS minutes
  FROM flights_v
)
GROUP BY departure_city
HAVING avg(minutes) > 180
ORDER BY avg(minutes) DESC, departure_city NULLS LAST
LIMIT 5
