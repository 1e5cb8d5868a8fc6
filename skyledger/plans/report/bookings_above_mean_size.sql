SELECT 2 AS id, count(*)::VARCHAR AS response
FROM (SELECT count(passenger_id) AS size FROM tickets GROUP BY book_ref)
WHERE size * (SELECT count(DISTINCT book_ref) FROM tickets) > (SELECT count(*) FROM tickets)
