SELECT flight_id, flight_no, count(*) AS segment_count, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT * FROM ticket_flights) JOIN flights USING (flight_id)
WHERE status <> 'Cancelled'
GROUP BY flight_id, flight_no
