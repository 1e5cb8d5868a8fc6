WITH segments AS (
  SELECT DISTINCT * FROM ticket_flights
), flown AS (
  SELECT departure_airport, arrival_airport,
         date_trunc('month', timezone('UTC', scheduled_departure) + INTERVAL 3 HOUR)::DATE AS flight_month,
         (SELECT count(*) FROM segments s WHERE s.flight_id = f.flight_id) AS sold,
         (SELECT coalesce(sum(amount), 0) FROM segments s WHERE s.flight_id = f.flight_id) AS takings,
         (SELECT count(*) FROM seats s WHERE s.aircraft_code = f.aircraft_code) AS seat_count,
         nullif(2 * 6371 * asin(sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)
         )), 'NaN') AS km
  FROM flights f
  LEFT JOIN airports a ON a.airport_code = departure_airport
  LEFT JOIN airports b ON b.airport_code = arrival_airport
  WHERE status IN ('Arrived', 'Departed')
)
SELECT departure_airport, arrival_airport, flight_month,
       count(*) AS flight_count,
       sum(sold)::BIGINT AS segment_count,
       sum(seat_count)::BIGINT AS seats_offered,
       sum(takings)::DECIMAL(20, 2) AS revenue,
       sum(sold) FILTER (seat_count > 0) / sum(seat_count) AS load_factor,
       sum(sold * km) AS passenger_km,
       sum(takings) / nullif(sum(sold * km), 0) AS revenue_per_passenger_km
FROM flown
GROUP BY departure_airport, arrival_airport, flight_month
