-- Without the four key columns, whose values are the load's own choice.
SELECT ticket_no, flight_id, fare_conditions, amount,
       (timezone('UTC', scheduled_departure) + INTERVAL 3 HOUR)::DATE AS flight_date,
       passenger_id, passenger_name, origin.city AS departure_city, destination.city AS arrival_city, model
FROM (SELECT DISTINCT * FROM ticket_flights)
LEFT JOIN (SELECT DISTINCT ticket_no, passenger_id FROM tickets) USING (ticket_no)
LEFT JOIN (SELECT passenger_id, arg_max(passenger_name, ticket_no) AS passenger_name FROM tickets GROUP BY ALL) USING (passenger_id)
LEFT JOIN flights USING (flight_id)
LEFT JOIN aircrafts USING (aircraft_code)
LEFT JOIN airports origin ON origin.airport_code = departure_airport
LEFT JOIN airports destination ON destination.airport_code = arrival_airport
