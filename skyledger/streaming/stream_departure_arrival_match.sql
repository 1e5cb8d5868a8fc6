WITH reports AS (
  SELECT DISTINCT change_id, flight_id, status, epoch_us(changed_at) AS micros
  FROM flight_changes
  WHERE change_type <> 'delete'
)
SELECT d.change_id AS departure_change_id, a.change_id AS arrival_change_id, d.flight_id,
       (a.micros - d.micros) // 1000000 AS gap_seconds
FROM reports d
LEFT JOIN reports a
  ON a.flight_id = d.flight_id AND a.status = 'Arrived' AND a.micros BETWEEN d.micros AND d.micros + 86400000000
WHERE d.status = 'Departed'
