WITH fares AS (
  SELECT * FROM (SELECT DISTINCT * FROM ticket_flights WHERE amount IS NOT NULL)
  JOIN (SELECT DISTINCT ticket_no, book_ref FROM tickets) USING (ticket_no)
  JOIN bookings USING (book_ref)
  JOIN flights USING (flight_id)
), entries(departure_airport, instant, sold, earned, refundable) AS (
  SELECT departure_airport, book_date, amount, 0, 0 FROM fares
  UNION ALL
  SELECT departure_airport, greatest(book_date, coalesce(actual_departure, scheduled_departure)), 0, amount, 0
  FROM fares WHERE status IN ('Departed', 'Arrived')
  UNION ALL
  SELECT departure_airport, greatest(book_date, scheduled_departure), 0, 0, amount
  FROM fares WHERE status = 'Cancelled'
), days AS (
  SELECT departure_airport, (instant AT TIME ZONE 'UTC' + INTERVAL 3 HOUR)::DATE AS ledger_date,
         sum(sold)::DECIMAL(20, 2) AS sold,
         sum(earned)::DECIMAL(20, 2) AS earned,
         sum(refundable)::DECIMAL(20, 2) AS refundable
  FROM entries
  GROUP BY ALL
)
SELECT *,
       sum(sold - earned - refundable) OVER (PARTITION BY departure_airport ORDER BY ledger_date)::DECIMAL(20, 2)
         AS deferred
FROM days
