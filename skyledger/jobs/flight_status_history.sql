WITH compared AS (
  SELECT *, lag(status) OVER history AS status_before, lag(change_type, 1, 'delete') OVER history AS type_before
  FROM (SELECT DISTINCT * FROM flight_changes)
  WINDOW history AS (PARTITION BY flight_id ORDER BY changed_at, change_id)
), turning_points AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY flight_id ORDER BY changed_at, change_id) AS valid_to
  FROM compared
  WHERE 'delete' IN (change_type, type_before) OR status IS DISTINCT FROM status_before
)
SELECT flight_id, row_number() OVER (PARTITION BY flight_id ORDER BY changed_at, change_id)::INT AS version,
       status, changed_at AS valid_from, valid_to
FROM turning_points
WHERE change_type <> 'delete'
