SELECT *, NULL::BIGINT AS last_change_id FROM flights ANTI JOIN flight_changes USING (flight_id)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at), change_id
FROM flight_changes
QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY changed_at DESC, change_id DESC) = 1
    AND change_type <> 'delete'
