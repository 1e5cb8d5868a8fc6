WITH RECURSIVE links AS (
  SELECT DISTINCT departure_city AS src, arrival_city AS dst FROM routes WHERE departure_city <> arrival_city
), cities AS (
  SELECT city FROM airports UNION SELECT departure_city FROM routes UNION SELECT arrival_city FROM routes
), walks(city, hops) AS (
  SELECT 'Москва', 0
  UNION
  SELECT dst, hops + 1 FROM walks JOIN links ON src = city WHERE hops < (SELECT count(*) FROM cities)
), fewest AS (
  SELECT city, min(hops) AS hops FROM walks GROUP BY city
)
SELECT c.city, f.hops,
       (SELECT min(src) FROM links JOIN fewest p ON p.city = src WHERE dst = c.city AND p.hops = f.hops - 1)
         AS previous_city
FROM cities c LEFT JOIN fewest f ON f.city = c.city
WHERE c.city IS NOT NULL
