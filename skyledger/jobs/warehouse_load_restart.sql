SELECT 'ticket_flights' AS table_name, count(*) AS row_count, count(DISTINCT t) AS distinct_rows, 1 AS completed_in_run
FROM ticket_flights t
UNION ALL SELECT 'flights_v', count(*), count(DISTINCT t), 1 FROM flights_v t
UNION ALL SELECT 'tickets', count(*), count(DISTINCT t), 1 FROM tickets t
UNION ALL SELECT 'airports', count(*), count(DISTINCT t), 2 FROM airports t
UNION ALL SELECT 'aircrafts', count(*), count(DISTINCT t), 2 FROM aircrafts t
UNION ALL SELECT 'routes', count(*), count(DISTINCT t), 2 FROM routes t
UNION ALL SELECT 'flights', count(*), count(DISTINCT t), 2 FROM flights t
