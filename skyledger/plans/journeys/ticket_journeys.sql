WITH legs AS (
  SELECT *,
         row_number() OVER itinerary AS leg,
         departure_airport = lag(arrival_airport) OVER itinerary
         AND epoch_us(scheduled_departure) - epoch_us(lag(scheduled_arrival) OVER itinerary)
             BETWEEN 0 AND 86400000000 AS continues
  FROM (SELECT DISTINCT * FROM ticket_flights) JOIN flights USING (flight_id)
  WINDOW itinerary AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)
), numbered AS (
  SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY ticket_no ORDER BY leg)::INT AS journey_no FROM legs
)
SELECT ticket_no, journey_no,
       first(departure_airport ORDER BY leg) AS origin,
       last(arrival_airport ORDER BY leg) AS destination,
       first(scheduled_departure ORDER BY leg) AS starts_at,
       last(scheduled_arrival ORDER BY leg) AS ends_at,
       count(*) AS segment_count,
       sum(amount)::DECIMAL(20, 2) AS fare
FROM numbered
GROUP BY ticket_no, journey_no
