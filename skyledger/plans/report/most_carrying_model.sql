SELECT 15 AS id, model AS response
FROM aircrafts
WHERE aircraft_code = (
  SELECT aircraft_code FROM flights JOIN ticket_flights USING (flight_id)
  WHERE status = 'Arrived'
  GROUP BY aircraft_code
  ORDER BY count(*) DESC, aircraft_code NULLS LAST
  LIMIT 1
)
