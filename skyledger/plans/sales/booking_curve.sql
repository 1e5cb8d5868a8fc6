WITH curve AS (
  SELECT departure_city,
         ((timezone('UTC', scheduled_departure) + INTERVAL 3 HOUR)::DATE
          - (timezone('UTC', book_date) + INTERVAL 3 HOUR)::DATE)::INT AS days_ahead,
         count(*) AS segment_count,
         coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue
  FROM (SELECT DISTINCT * FROM ticket_flights)
  JOIN (SELECT DISTINCT ticket_no, book_ref FROM tickets) USING (ticket_no)
  JOIN bookings USING (book_ref)
  JOIN flights_v USING (flight_id)
  WHERE status IN ('Arrived', 'Departed') AND departure_city IS NOT NULL
  GROUP BY departure_city, days_ahead
)
SELECT *,
       sum(segment_count) OVER (PARTITION BY departure_city ORDER BY days_ahead DESC)
       / sum(segment_count) OVER (PARTITION BY departure_city) AS booked_share
FROM curve
