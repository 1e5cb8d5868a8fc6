WITH timed AS (
  SELECT flight_id, status,
    duration_minutes(actual_duration) AS minutes
  FROM flights_v
)
SELECT passenger_id,
       count(DISTINCT book_ref) AS booking_count,
       count(DISTINCT ticket_no) AS ticket_count,
       count(flight_id) AS segment_count,
       coalesce(sum(amount) FILTER (status <> 'Cancelled'), 0)::DECIMAL(20, 2) AS spend,
       coalesce(sum(minutes) FILTER (status = 'Arrived'), 0)::BIGINT AS flown_minutes
FROM (SELECT DISTINCT ticket_no, book_ref, passenger_id FROM tickets)
LEFT JOIN (SELECT DISTINCT * FROM ticket_flights) USING (ticket_no)
LEFT JOIN timed USING (flight_id)
WHERE passenger_id IS NOT NULL
GROUP BY passenger_id
