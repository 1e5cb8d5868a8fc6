WITH RECURSIVE links AS (
  SELECT DISTINCT departure_city AS src, arrival_city AS dst FROM routes WHERE departure_city <> arrival_city
), cities AS (
  SELECT city FROM airports UNION SELECT departure_city FROM routes UNION SELECT arrival_city FROM routes
), reaches(origin, city) AS (
  SELECT city, city FROM cities WHERE city IS NOT NULL
  UNION
  SELECT origin, dst FROM reaches JOIN links ON src = city
)
SELECT there.origin AS city, min(there.city) AS component, count(*) AS component_size
FROM reaches there JOIN reaches back ON there.city = back.origin AND there.origin = back.city
GROUP BY there.origin
