SELECT aircraft_code,
       date_trunc('month', timezone('UTC', scheduled_departure) + INTERVAL 3 HOUR)::DATE AS flight_month,
       model,
       count(*) AS flight_count,
       coalesce(sum(segments), 0)::BIGINT AS segment_count,
       sum(greatest(epoch_us(actual_arrival) - epoch_us(actual_departure), 0) // 60000000)::BIGINT AS air_minutes
FROM flights
LEFT JOIN (SELECT flight_id, count(DISTINCT ticket_no) AS segments FROM ticket_flights GROUP BY flight_id)
  USING (flight_id)
LEFT JOIN aircrafts USING (aircraft_code)
WHERE status = 'Arrived'
GROUP BY aircraft_code, flight_month, model
