WITH parsed AS (
  SELECT *,
    duration_minutes(scheduled_duration) AS scheduled_minutes,
    duration_minutes(actual_duration) AS actual_minutes
  FROM flights_v
), judged AS (
  SELECT flight_id, concat_ws(',',
    if(status IN ('Scheduled', 'On Time', 'Delayed', 'Departed', 'Arrived', 'Cancelled'), NULL, 'bad_status'),
    if(departure_city IS NULL OR arrival_city IS NULL, 'missing_city', NULL),
    if(status IN ('Departed', 'Arrived') AND actual_departure IS NULL
       OR status = 'Arrived' AND actual_arrival IS NULL, 'missing_time', NULL),
    if(actual_arrival < actual_departure, 'time_order', NULL),
    if(scheduled_duration IS NOT NULL AND scheduled_minutes IS NULL
       OR actual_duration IS NOT NULL AND actual_minutes IS NULL, 'bad_duration', NULL)) AS reasons
  FROM parsed
)
SELECT flight_id, reasons = '' AS accepted, reasons FROM judged
