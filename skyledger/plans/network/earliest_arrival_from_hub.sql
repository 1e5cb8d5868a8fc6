WITH RECURSIVE timetable AS (
  SELECT * FROM flights_v WHERE status <> 'Cancelled' AND scheduled_arrival > scheduled_departure
), landings(airport_code, landed) AS (
  SELECT arrival_airport, scheduled_arrival
  FROM timetable
  WHERE departure_city = 'Москва' AND scheduled_departure >= TIMESTAMPTZ '2016-09-13 00:00:00+03'
  UNION
  SELECT arrival_airport, scheduled_arrival
  FROM landings
  JOIN timetable
    ON departure_airport = airport_code AND epoch_us(scheduled_departure) >= epoch_us(landed) + 2400000000
)
SELECT airport_code, min(landed) AS earliest_arrival FROM landings GROUP BY airport_code
