SELECT 1 AS id, max(size)::VARCHAR AS response
FROM (SELECT count(passenger_id) AS size FROM tickets GROUP BY book_ref)
