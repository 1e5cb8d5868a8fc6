SELECT ticket_no, flight_id, count(*) AS copies,
       CASE WHEN ticket_no NOT IN (SELECT ticket_no FROM tickets) THEN 'unknown_ticket'
            WHEN flight_id NOT IN (SELECT flight_id FROM flights) THEN 'unknown_flight'
            WHEN amount IS NULL OR amount < 0 THEN 'bad_amount'
            ELSE 'accepted' END AS outcome
FROM ticket_flights
GROUP BY ticket_no, flight_id, amount
