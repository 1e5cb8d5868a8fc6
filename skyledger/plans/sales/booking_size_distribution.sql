WITH parties AS (
  SELECT date_trunc('month', timezone('UTC', book_date) + INTERVAL 3 HOUR)::DATE AS book_month,
         count(DISTINCT passenger_id) AS party_size
  FROM tickets LEFT JOIN bookings USING (book_ref)
  GROUP BY book_ref, book_month
), compared AS (
  SELECT *, count(*) OVER same_month AS bookings, sum(party_size) OVER same_month AS passengers
  FROM parties
  WINDOW same_month AS (PARTITION BY book_month)
)
SELECT book_month, party_size, count(*) AS booking_count, count(*) / bookings AS share,
       party_size * bookings > passengers AS above_mean
FROM compared
GROUP BY book_month, party_size, bookings, passengers
