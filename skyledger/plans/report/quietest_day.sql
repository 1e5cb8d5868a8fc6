SELECT 19 AS id, departure_date::VARCHAR AS response
FROM (SELECT (timezone('UTC', actual_departure) + INTERVAL 3 HOUR)::DATE AS departure_date, status FROM flights)
WHERE departure_date IS NOT NULL AND status <> 'Cancelled'
GROUP BY departure_date
ORDER BY count(*), departure_date
LIMIT 1
