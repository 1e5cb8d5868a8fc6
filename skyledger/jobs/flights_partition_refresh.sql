WITH refreshed AS (
  SELECT * FROM flights ANTI JOIN flight_changes USING (flight_id)
  UNION ALL
  SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
  FROM flight_changes
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, change_id DESC) = 1
      AND change_type <> 'delete'
), both_states AS (
  SELECT false AS later, actual_departure, f AS flight FROM flights f
  UNION ALL
  SELECT true, actual_departure, f FROM refreshed f
)
SELECT (timezone('UTC', actual_departure) + INTERVAL 3 HOUR)::DATE AS actual_departure_date,
       count(*) FILTER (NOT later) AS rows_before,
       count(*) FILTER (later) AS rows_after,
       list(flight ORDER BY flight.flight_id) FILTER (NOT later)
         IS DISTINCT FROM list(flight ORDER BY flight.flight_id) FILTER (later) AS changed
FROM both_states
GROUP BY actual_departure_date
