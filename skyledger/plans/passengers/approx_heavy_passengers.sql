SELECT passenger_id, count(*) AS estimated_rows, (SELECT count(passenger_id) FROM tickets) AS total_rows
FROM tickets
WHERE passenger_id IS NOT NULL
GROUP BY passenger_id
HAVING 1000 * count(*) >= (SELECT count(passenger_id) FROM tickets)
