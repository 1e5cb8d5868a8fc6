SELECT *, amount::DOUBLE / nullif(passenger_total, 0)::DOUBLE AS share
FROM (
  SELECT ticket_no, flight_id, passenger_id, amount,
         sum(amount) OVER (PARTITION BY passenger_id)::DECIMAL(20, 2) AS passenger_total,
         sum(amount) OVER (PARTITION BY passenger_id ORDER BY scheduled_departure, flight_id, ticket_no)
           ::DECIMAL(20, 2) AS running_total
  FROM (SELECT DISTINCT * FROM ticket_flights)
  JOIN (SELECT DISTINCT ticket_no, passenger_id FROM tickets) USING (ticket_no)
  JOIN flights USING (flight_id)
  WHERE status <> 'Cancelled' AND amount IS NOT NULL AND passenger_id IS NOT NULL
)
