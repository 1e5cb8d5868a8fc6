WITH latest AS (
  SELECT * FROM flight_changes
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT city, (timezone('UTC', actual_departure) + INTERVAL 3 HOUR)::DATE AS departure_date, count(*) AS departures
FROM latest LEFT JOIN airports ON airport_code = departure_airport
WHERE change_type <> 'delete' AND status IN ('Arrived', 'Departed') AND actual_departure IS NOT NULL
GROUP BY city, departure_date
