WITH legs AS (
  SELECT *,
         row_number() OVER itinerary AS leg,
         departure_airport = lag(arrival_airport) OVER itinerary
         AND epoch_us(scheduled_departure) - epoch_us(lag(scheduled_arrival) OVER itinerary)
             BETWEEN 0 AND 86400000000 AS continues
  FROM (SELECT DISTINCT * FROM ticket_flights) JOIN flights_v USING (flight_id)
  WINDOW itinerary AS (PARTITION BY ticket_no ORDER BY scheduled_departure, flight_id)
), numbered AS (
  SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY ticket_no ORDER BY leg) AS journey_no FROM legs
), trips AS (
  SELECT first(departure_city ORDER BY leg) AS origin_city,
         last(arrival_city ORDER BY leg) AS destination_city,
         count(*) AS segments,
         sum(amount) AS fare
  FROM numbered
  GROUP BY ticket_no, journey_no
)
SELECT origin_city, destination_city,
       count(*) AS journeys,
       coalesce(sum(fare), 0)::DECIMAL(20, 2) AS revenue,
       min(segments) AS fewest_segments
FROM trips
WHERE segments >= 2
  AND origin_city <> destination_city
  AND NOT EXISTS (SELECT 1 FROM routes WHERE departure_city = origin_city AND arrival_city = destination_city)
GROUP BY origin_city, destination_city
