SELECT 5 AS id, max(segments)::VARCHAR AS response
FROM (SELECT count(*) AS segments FROM tickets JOIN ticket_flights USING (ticket_no) GROUP BY book_ref)
