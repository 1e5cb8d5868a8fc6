SELECT 18 AS id, flight_id::VARCHAR AS response
FROM flights JOIN ticket_flights USING (flight_id)
WHERE status <> 'Cancelled'
GROUP BY flight_id
ORDER BY sum(amount) DESC NULLS LAST, flight_id
LIMIT 1
