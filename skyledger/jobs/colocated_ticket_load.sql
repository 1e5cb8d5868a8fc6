SELECT segment_count, count(*) AS ticket_count
FROM (
  SELECT count(DISTINCT flight_id) AS segment_count
  FROM tickets LEFT JOIN ticket_flights USING (ticket_no)
  GROUP BY ticket_no
)
GROUP BY segment_count
