WITH made AS (
  SELECT * FROM flight_changes WHERE changed_at < TIMESTAMPTZ '2016-11-01 00:00:00+03'
)
SELECT * FROM flights ANTI JOIN made USING (flight_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
FROM made
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
