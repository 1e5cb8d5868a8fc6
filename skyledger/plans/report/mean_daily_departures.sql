SELECT 20 AS id, (count(*) // 30)::VARCHAR AS response
FROM flights_v
WHERE departure_city = 'Москва'
  AND status IN ('Arrived', 'Departed')
  AND date_trunc('month', timezone('UTC', actual_departure) + INTERVAL 3 HOUR)::DATE = DATE '2016-09-01'
