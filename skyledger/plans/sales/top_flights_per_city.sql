WITH earnings AS (
  SELECT departure_city, flight_id, sum(amount)::DECIMAL(20, 2) AS revenue,
         date_trunc('month', timezone('UTC', scheduled_departure) + INTERVAL 3 HOUR)::DATE AS flight_month
  FROM flights_v JOIN (SELECT DISTINCT * FROM ticket_flights) USING (flight_id)
  WHERE status <> 'Cancelled' AND departure_city IS NOT NULL AND amount IS NOT NULL
  GROUP BY departure_city, flight_month, flight_id
)
SELECT departure_city, flight_month,
       row_number() OVER (PARTITION BY departure_city, flight_month ORDER BY revenue DESC, flight_id)::INT AS place,
       flight_id, revenue
FROM earnings
QUALIFY place <= 3
