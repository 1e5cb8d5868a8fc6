WITH declared AS (
  SELECT 'tickets' AS table_name, column_name, column_type FROM (DESCRIBE tickets)
  UNION ALL SELECT 'ticket_flights', column_name, column_type FROM (DESCRIBE ticket_flights)
  UNION ALL SELECT 'flights', column_name, column_type FROM (DESCRIBE flights)
  UNION ALL SELECT 'flights_v', column_name, column_type FROM (DESCRIBE flights_v)
), cells AS (
  SELECT 'tickets' AS table_name, *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM tickets) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'ticket_flights', *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM ticket_flights) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'flights', *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM flights) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
  UNION ALL SELECT 'flights_v', *
  FROM (SELECT COLUMNS(*)::VARCHAR FROM flights_v) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
  SELECT table_name, column_name, cell, count(*) AS times FROM cells GROUP BY table_name, column_name, cell
)
SELECT table_name, column_name,
       coalesce(sum(times), 0)::BIGINT AS row_count,
       coalesce(sum(times) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(times) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
       (max(length(cell)) FILTER (column_type = 'VARCHAR'))::INT AS max_length
FROM declared LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
