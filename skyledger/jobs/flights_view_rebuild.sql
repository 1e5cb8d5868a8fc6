WITH timed AS (
  SELECT *, [printf('%s%02d:%02d:%02d', CASE WHEN s < 0 THEN '-' ELSE '' END, abs(s) // 3600, abs(s) // 60 % 60, abs(s) % 60)
             FOR s IN [(epoch_us(scheduled_arrival) - epoch_us(scheduled_departure)) // 1000000,
                       (epoch_us(actual_arrival) - epoch_us(actual_departure)) // 1000000]] AS durations
  FROM flights
)
SELECT timed.* EXCLUDE (durations),
       origin.airport_name AS departure_airport_name, origin.city AS departure_city,
       destination.airport_name AS arrival_airport_name, destination.city AS arrival_city,
       durations[1] AS scheduled_duration, durations[2] AS actual_duration
FROM timed
LEFT JOIN airports origin ON origin.airport_code = departure_airport
LEFT JOIN airports destination ON destination.airport_code = arrival_airport
