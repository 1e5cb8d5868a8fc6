WITH departed AS (
  SELECT flight_id, departure_city, arrival_city,
         (timezone('UTC', actual_departure) + INTERVAL 3 HOUR)::DATE AS departure_date
  FROM flights_v
  WHERE status IN ('Arrived', 'Departed') AND departure_city IS NOT NULL AND actual_departure IS NOT NULL
), calendar AS (
  SELECT departure_city,
         unnest(generate_series(min(departure_date), max(departure_date), INTERVAL 1 DAY))::DATE AS departure_date
  FROM departed
  GROUP BY departure_city
)
SELECT departure_city, departure_date,
       count(flight_id) AS departures,
       count(DISTINCT arrival_city) AS destinations,
       avg(count(flight_id)) OVER (PARTITION BY departure_city ORDER BY departure_date ROWS 6 PRECEDING)
         AS mean_7_days
FROM calendar LEFT JOIN departed USING (departure_city, departure_date)
GROUP BY departure_city, departure_date
