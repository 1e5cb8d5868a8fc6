SELECT 16 AS id, (sum(actual) - sum(scheduled))::VARCHAR AS response
FROM (
  SELECT
    duration_minutes(actual_duration) AS actual,
    duration_minutes(scheduled_duration) AS scheduled
  FROM flights_v
  WHERE status = 'Arrived'
)
