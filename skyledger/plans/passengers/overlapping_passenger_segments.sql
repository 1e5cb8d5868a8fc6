WITH booked AS (
  SELECT passenger_id, flight_id, scheduled_departure, scheduled_arrival, count(DISTINCT ticket_no) AS seats
  FROM tickets JOIN ticket_flights USING (ticket_no) JOIN flights USING (flight_id)
  WHERE passenger_id IS NOT NULL AND status <> 'Cancelled' AND scheduled_arrival > scheduled_departure
  GROUP BY passenger_id, flight_id, scheduled_departure, scheduled_arrival
), compared AS (
  SELECT a.passenger_id, a.seats, sum(b.seats) - 1 AS rivals
  FROM booked a
  JOIN booked b
    ON a.passenger_id = b.passenger_id
   AND a.scheduled_departure < b.scheduled_arrival
   AND b.scheduled_departure < a.scheduled_arrival
  GROUP BY a.passenger_id, a.flight_id, a.seats
)
SELECT passenger_id,
       sum(seats)::BIGINT AS segment_count,
       (sum(seats) FILTER (rivals > 0))::BIGINT AS overlapping_segments,
       (sum(seats * rivals) // 2)::BIGINT AS overlapping_pairs
FROM compared
GROUP BY passenger_id
HAVING max(rivals) > 0
