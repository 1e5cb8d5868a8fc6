SELECT *,
       actual_minutes - scheduled_minutes AS overrun_minutes,
       CASE WHEN actual_minutes >= 0
            THEN concat(actual_minutes // 60, ':', actual_minutes % 60, ':00') END AS actual_text
FROM (
  SELECT flight_id,
    duration_minutes(scheduled_duration) AS scheduled_minutes,
    duration_minutes(actual_duration) AS actual_minutes
  FROM flights_v
)
