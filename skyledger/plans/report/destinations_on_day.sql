SELECT DISTINCT 17 AS id, arrival_city AS response
FROM flights_v
WHERE departure_city = 'Санкт-Петербург'
  AND status IN ('Arrived', 'Departed')
  AND (timezone('UTC', actual_departure) + INTERVAL 3 HOUR)::DATE = DATE '2016-09-13'
