WITH checked(link, value, known) AS (
  SELECT 'tickets.book_ref', book_ref, book_ref IN (SELECT book_ref FROM bookings) FROM tickets
  UNION ALL
  SELECT 'ticket_flights.ticket_no', ticket_no, ticket_no IN (SELECT ticket_no FROM tickets) FROM ticket_flights
  UNION ALL
  SELECT 'ticket_flights.flight_id', flight_id::VARCHAR, flight_id IN (SELECT flight_id FROM flights)
  FROM ticket_flights
  UNION ALL
  SELECT 'flights.aircraft_code', aircraft_code, aircraft_code IN (SELECT aircraft_code FROM aircrafts) FROM flights
  UNION ALL
  SELECT 'flights.departure_airport', departure_airport, departure_airport IN (SELECT airport_code FROM airports)
  FROM flights
  UNION ALL
  SELECT 'flights.arrival_airport', arrival_airport, arrival_airport IN (SELECT airport_code FROM airports)
  FROM flights
), links(link) AS (
  VALUES ('tickets.book_ref'), ('ticket_flights.ticket_no'), ('ticket_flights.flight_id'),
         ('flights.aircraft_code'), ('flights.departure_airport'), ('flights.arrival_airport')
)
SELECT links.link,
       count(checked.link) AS row_count,
       count(checked.link) - count(value) AS null_rows,
       count(value) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT known) AS orphan_values
FROM links LEFT JOIN checked ON links.link = checked.link
GROUP BY links.link
