SELECT flight_id, status, aircraft_code, actual_departure, actual_arrival, changed_at, change_id AS last_change_id
FROM flight_changes
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
