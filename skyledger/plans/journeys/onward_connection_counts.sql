WITH operated AS (SELECT * FROM flights WHERE status <> 'Cancelled')
SELECT a.flight_id,
       count(b.flight_id) AS onward_flights,
       count(DISTINCT b.arrival_airport) AS onward_airports,
       min(b.scheduled_departure) AS first_onward
FROM operated a
LEFT JOIN operated b
  ON b.departure_airport = a.arrival_airport
 AND b.arrival_airport <> a.departure_airport
 AND epoch_us(b.scheduled_departure) >= epoch_us(a.scheduled_arrival) + 2400000000
 AND epoch_us(b.scheduled_departure) <= epoch_us(a.scheduled_arrival) + 21600000000
GROUP BY a.flight_id
