SELECT 12 AS id, concat(origin, '|', destination) AS response
FROM (
  SELECT a.city AS origin, b.city AS destination FROM airports a JOIN airports b ON a.city < b.city
  EXCEPT
  SELECT departure_city, arrival_city FROM routes
)
