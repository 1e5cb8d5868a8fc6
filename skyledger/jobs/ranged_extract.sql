SELECT flight_id, count(*) AS row_count, count(DISTINCT ticket_no) AS distinct_tickets,
       sum(amount)::DECIMAL(20, 2) AS amount_total
FROM ticket_flights
GROUP BY flight_id
