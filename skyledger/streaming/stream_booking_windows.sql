WITH placed AS (
  SELECT total_amount,
         time_bucket(INTERVAL 6 HOUR, timezone('UTC', book_date), TIMESTAMP '2000-01-01 21:00:00')
         - to_hours(unnest([0, 6, 12, 18])) AS utc_start
  FROM bookings
)
SELECT timezone('UTC', utc_start) AS window_start,
       timezone('UTC', utc_start + INTERVAL 24 HOUR) AS window_end,
       count(*) AS booking_count,
       sum(total_amount)::DECIMAL(22, 2) AS revenue,
       max(total_amount) AS largest_total
FROM placed
GROUP BY utc_start
