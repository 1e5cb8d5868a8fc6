WITH booked AS (
  SELECT passenger_id, date_trunc('month', timezone('UTC', book_date) + INTERVAL 3 HOUR)::DATE AS book_month
  FROM tickets JOIN bookings USING (book_ref)
  WHERE passenger_id IS NOT NULL
), cohorts AS (
  SELECT passenger_id, min(book_month) AS cohort_month, count(*) OVER (PARTITION BY min(book_month)) AS cohort_size
  FROM booked
  GROUP BY passenger_id
)
SELECT cohort_month, date_diff('month', cohort_month, book_month)::INT AS months_later,
       count(DISTINCT passenger_id) AS passengers, count(DISTINCT passenger_id) / cohort_size AS retention
FROM booked JOIN cohorts USING (passenger_id)
GROUP BY cohort_month, book_month, cohort_size
