SELECT c.flight_id,
       (SELECT count(DISTINCT ticket_no) FROM ticket_flights s WHERE s.flight_id = c.flight_id) AS segment_count,
       n.flight_id AS next_flight_id,
       (epoch_us(n.scheduled_departure) - epoch_us(c.scheduled_departure)) // 60000000 AS wait_minutes
FROM flights_v c
LEFT JOIN (SELECT * FROM flights_v WHERE status <> 'Cancelled') n
  ON n.departure_city = c.departure_city
 AND n.arrival_city = c.arrival_city
 AND n.scheduled_departure >= c.scheduled_departure
WHERE c.status = 'Cancelled'
QUALIFY row_number() OVER (PARTITION BY c.flight_id ORDER BY n.scheduled_departure, n.flight_id) = 1
