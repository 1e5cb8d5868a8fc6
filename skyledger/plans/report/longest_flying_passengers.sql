WITH flown AS (
  SELECT flight_id,
    duration_minutes(actual_duration) AS minutes
  FROM flights_v
  WHERE status = 'Arrived'
), matched AS (
  SELECT passenger_id, passenger_name, contact_data, sum(minutes) OVER (PARTITION BY passenger_id) AS total
  FROM flown JOIN ticket_flights USING (flight_id) JOIN tickets USING (ticket_no)
)
SELECT DISTINCT 9 AS id,
  concat_ws('|', passenger_id, passenger_name, contact_data, concat(total // 60, ':', total % 60, ':00')) AS response
FROM matched
WHERE total = (SELECT max(total) FROM matched)
