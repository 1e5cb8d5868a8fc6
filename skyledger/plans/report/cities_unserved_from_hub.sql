SELECT 13 AS id, city AS response
FROM (
  SELECT city FROM airports WHERE city <> 'Москва'
  EXCEPT
  SELECT arrival_city FROM routes WHERE departure_city = 'Москва'
)
