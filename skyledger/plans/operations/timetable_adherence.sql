WITH checked AS (
  SELECT flight_id, flight_no, departure_airport, arrival_airport, f.aircraft_code,
         count(r.flight_no) > 0 AS in_timetable,
         bool_or(list_contains(days_of_week, isodow(timezone('UTC', scheduled_departure) + INTERVAL 3 HOUR))) AS on_day,
         bool_or(r.aircraft_code = f.aircraft_code) AS on_aircraft
  FROM flights f LEFT JOIN routes r USING (flight_no, departure_airport, arrival_airport)
  WHERE status IN ('Arrived', 'Departed')
  GROUP BY flight_id, flight_no, departure_airport, arrival_airport, f.aircraft_code
)
SELECT flight_no, departure_airport, arrival_airport, in_timetable,
       count(*) AS flight_count,
       count(*) FILTER (on_day IS NOT TRUE) AS other_weekday,
       count(*) FILTER (aircraft_code IS NOT NULL AND on_aircraft IS NOT TRUE) AS other_aircraft,
       count(*) FILTER (aircraft_code IS NULL) AS unknown_aircraft
FROM checked
GROUP BY flight_no, departure_airport, arrival_airport, in_timetable
