SELECT flight_id, 'only_in_flights' AS kind, NULL::VARCHAR AS differing_columns
FROM flights ANTI JOIN flights_v USING (flight_id)
UNION ALL
SELECT flight_id, 'only_in_view', NULL FROM flights_v ANTI JOIN flights USING (flight_id)
UNION ALL
SELECT flight_id, 'different', differing
FROM (
  SELECT flight_id, concat_ws(',',
    if(f.actual_arrival IS DISTINCT FROM v.actual_arrival, 'actual_arrival', NULL),
    if(f.actual_departure IS DISTINCT FROM v.actual_departure, 'actual_departure', NULL),
    if(f.aircraft_code IS DISTINCT FROM v.aircraft_code, 'aircraft_code', NULL),
    if(f.arrival_airport IS DISTINCT FROM v.arrival_airport, 'arrival_airport', NULL),
    if(f.departure_airport IS DISTINCT FROM v.departure_airport, 'departure_airport', NULL),
    if(f.flight_no IS DISTINCT FROM v.flight_no, 'flight_no', NULL),
    if(f.scheduled_arrival IS DISTINCT FROM v.scheduled_arrival, 'scheduled_arrival', NULL),
    if(f.scheduled_departure IS DISTINCT FROM v.scheduled_departure, 'scheduled_departure', NULL),
    if(f.status IS DISTINCT FROM v.status, 'status', NULL)) AS differing
  FROM flights f JOIN flights_v v USING (flight_id)
)
WHERE differing <> ''
