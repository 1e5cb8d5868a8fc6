WITH movements AS (
  SELECT unnest([departure_airport, arrival_airport]) AS airport_code,
         date_trunc('minute', timezone('UTC', unnest([scheduled_departure, scheduled_arrival]))) AS utc_minute
  FROM flights
  WHERE status <> 'Cancelled'
), counted AS (
  SELECT *, (utc_minute + INTERVAL 3 HOUR)::DATE AS movement_date,
         count(*) OVER (PARTITION BY airport_code ORDER BY utc_minute
                        RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING) AS in_hour
  FROM movements
)
SELECT airport_code, movement_date, count(*) AS movements, max(in_hour) AS peak_movements,
       timezone('UTC', first(utc_minute ORDER BY in_hour DESC, utc_minute)) AS peak_start
FROM counted
GROUP BY airport_code, movement_date
