WITH sold AS (
  SELECT date_trunc('month', timezone('UTC', scheduled_departure) + INTERVAL 3 HOUR)::DATE AS flight_month,
         departure_city, fare_conditions, amount, passenger_id
  FROM (SELECT DISTINCT * FROM ticket_flights)
  JOIN flights_v USING (flight_id)
  LEFT JOIN (SELECT DISTINCT ticket_no, passenger_id FROM tickets) USING (ticket_no)
  WHERE status <> 'Cancelled'
)
SELECT (3 - grouping(flight_month) - grouping(departure_city) - grouping(fare_conditions))::INT AS depth,
       flight_month, departure_city, fare_conditions,
       count(*) AS segment_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       count(DISTINCT passenger_id) AS passengers
FROM sold
GROUP BY ROLLUP (flight_month, departure_city, fare_conditions)
HAVING count(*) > 0
