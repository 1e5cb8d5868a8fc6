WITH mentions(table_name, airport_code, named_city) AS (
  SELECT 'flights_v', departure_airport, departure_city FROM flights_v
  UNION ALL SELECT 'flights_v', arrival_airport, arrival_city FROM flights_v
  UNION ALL SELECT 'routes', departure_airport, departure_city FROM routes
  UNION ALL SELECT 'routes', arrival_airport, arrival_city FROM routes
)
SELECT table_name, airport_code, named_city, city AS listed_city, count(*) AS mentions
FROM mentions JOIN airports USING (airport_code)
WHERE named_city IS DISTINCT FROM city
GROUP BY ALL
