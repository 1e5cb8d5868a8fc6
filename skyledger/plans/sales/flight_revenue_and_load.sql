WITH cabins AS (
  SELECT flight_id, aircraft_code, fare_conditions, count(ticket_no) AS sold, sum(amount) AS amount
  FROM flights LEFT JOIN (SELECT DISTINCT * FROM ticket_flights) USING (flight_id)
  GROUP BY flight_id, aircraft_code, fare_conditions
), seated AS (
  SELECT *,
         (SELECT count(*) FROM seats s WHERE s.aircraft_code = c.aircraft_code) AS seat_count,
         (SELECT count(*) FROM seats s
          WHERE s.aircraft_code = c.aircraft_code AND s.fare_conditions = c.fare_conditions) AS cabin_seats
  FROM cabins c
)
SELECT flight_id,
       sum(sold)::BIGINT AS segment_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
       seat_count,
       sum(sold) / nullif(seat_count, 0) AS load_factor,
       CASE WHEN seat_count > 0
            THEN sum(if(fare_conditions IS NULL, 0, greatest(sold - cabin_seats, 0)))::BIGINT END AS oversold
FROM seated
GROUP BY flight_id, seat_count
