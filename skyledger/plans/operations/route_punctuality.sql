WITH delayed AS (
  SELECT *,
         CASE WHEN status IN ('Arrived', 'Departed')
              THEN floor((epoch_us(actual_departure) - epoch_us(scheduled_departure)) / 1e6)::BIGINT END AS delay
  FROM flights
), pairs AS (
  SELECT departure_airport, arrival_airport,
         count(*) AS flight_count,
         count(*) FILTER (status = 'Cancelled') AS cancelled,
         count(delay) AS measured,
         count(*) FILTER (delay > 900) AS late,
         list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
  FROM delayed
  GROUP BY departure_airport, arrival_airport
)
SELECT * EXCLUDE (delays),
       delays[(measured + 1) // 2] AS median_delay,
       delays[(9 * measured + 9) // 10] AS p90_delay
FROM pairs
