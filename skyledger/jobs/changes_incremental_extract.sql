SELECT (timezone('UTC', received_at) + INTERVAL 3 HOUR)::DATE AS received_date,
       count(*) AS row_count, max(received_at) AS last_received_at
FROM flight_changes
GROUP BY received_date
