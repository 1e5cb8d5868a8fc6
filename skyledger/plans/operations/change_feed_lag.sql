WITH deliveries AS (
  SELECT (timezone('UTC', received_at) + INTERVAL 3 HOUR)::DATE AS received_date,
         epoch_us(received_at) - epoch_us(changed_at) AS lag_micros,
         row_number() OVER (PARTITION BY change_id) = 1 AS is_first
  FROM flight_changes
)
SELECT received_date,
       count(*) FILTER (is_first) AS changes,
       count(*) FILTER (NOT is_first) AS repeats,
       count(*) FILTER (is_first AND lag_micros > 600000000) AS late,
       avg(floor(lag_micros / 1000000)) FILTER (is_first) AS mean_lag_seconds,
       max(floor(lag_micros / 1000000))::BIGINT AS longest_lag_seconds
FROM deliveries
GROUP BY received_date
