WITH matched AS (
  SELECT passenger_id, passenger_name, contact_data, sum(amount) OVER (PARTITION BY passenger_id) AS total
  FROM flights JOIN ticket_flights USING (flight_id) JOIN tickets USING (ticket_no)
  WHERE status <> 'Cancelled'
)
SELECT 8 AS id, concat_ws('|', passenger_id, passenger_name, contact_data, total::VARCHAR) AS response
FROM matched
WHERE total = (SELECT min(total) FROM matched)
