WITH parties AS (
  SELECT count(passenger_id) AS size,
         list(passenger_id ORDER BY passenger_id) FILTER (passenger_id IS NOT NULL) AS members
  FROM tickets
  GROUP BY book_ref
)
SELECT 3 AS id, count(*)::VARCHAR AS response
FROM (SELECT members FROM parties WHERE size = (SELECT max(size) FROM parties) GROUP BY members HAVING count(*) > 1)
