SELECT 'seats' AS table_name, NULL::DATE AS partition_date, count(*) AS row_count FROM seats
UNION ALL
SELECT 'flights_v', (timezone('UTC', actual_departure) + INTERVAL 3 HOUR)::DATE AS partition_date, count(*)
FROM flights_v
GROUP BY partition_date
