WITH fares AS (
  SELECT book_ref, sum(amount) AS amount
  FROM (SELECT DISTINCT ticket_no, book_ref FROM tickets)
  LEFT JOIN (SELECT DISTINCT * FROM ticket_flights) USING (ticket_no)
  GROUP BY book_ref
), compared AS (
  SELECT coalesce(b.book_ref, f.book_ref) AS book_ref,
         CASE WHEN b.book_ref IS NULL THEN 'no_booking'
              WHEN f.book_ref IS NULL THEN 'no_tickets'
              WHEN total_amount IS NULL THEN 'no_total'
              WHEN total_amount <> coalesce(amount, 0) THEN 'mismatch' END AS kind,
         total_amount,
         coalesce(amount, 0)::DECIMAL(20, 2) AS fare_total
  FROM bookings b FULL JOIN fares f ON b.book_ref = f.book_ref
)
SELECT *, (total_amount - fare_total)::DECIMAL(21, 2) AS difference FROM compared WHERE kind IS NOT NULL
