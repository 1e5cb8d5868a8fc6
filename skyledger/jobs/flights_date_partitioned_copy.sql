SELECT *, (timezone('UTC', actual_departure) + INTERVAL 3 HOUR)::DATE AS actual_departure_date FROM flights_v
