WITH legs AS (
  SELECT *, row_number() OVER (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id) AS leg
  FROM (SELECT DISTINCT * FROM ticket_flights) JOIN flights USING (flight_id)
), changes AS (
  SELECT a.arrival_airport AS airport_code,
         (timezone('UTC', a.scheduled_arrival) + INTERVAL 3 HOUR)::DATE AS connection_date,
         coalesce(a.status = 'Cancelled' OR b.status = 'Cancelled', false) AS called_off,
         epoch_us(b.actual_departure) - epoch_us(a.actual_arrival) AS gap
  FROM legs a JOIN legs b ON a.ticket_no = b.ticket_no AND a.leg + 1 = b.leg
  WHERE a.arrival_airport = b.departure_airport
    AND epoch_us(b.scheduled_departure) - epoch_us(a.scheduled_arrival) BETWEEN 0 AND 86400000000
)
SELECT airport_code, connection_date,
       count(*) AS connections,
       count(*) FILTER (called_off) AS cancelled,
       count(*) FILTER (NOT called_off AND gap IS NULL) AS unmeasured,
       count(*) FILTER (NOT called_off AND gap < 1800000000) AS missed
FROM changes
GROUP BY airport_code, connection_date
