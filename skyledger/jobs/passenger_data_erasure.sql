-- With 'token' in place of every token, whose value is the job's own choice.
WITH timed AS (
  SELECT tickets.*, greatest(book_date, last_arrival) AS active
  FROM tickets
  LEFT JOIN bookings USING (book_ref)
  LEFT JOIN (
    SELECT ticket_no, max(scheduled_arrival) AS last_arrival FROM ticket_flights JOIN flights USING (flight_id) GROUP BY ALL
  ) USING (ticket_no)
), marked AS (
  SELECT *, coalesce(max(active) OVER holder < TIMESTAMPTZ '2016-09-01 00:00:00+03', false) AS erased
  FROM timed
  WINDOW holder AS (PARTITION BY passenger_id, CASE WHEN passenger_id IS NULL THEN ticket_no END)
)
SELECT ticket_no, book_ref,
       CASE WHEN erased AND passenger_id IS NOT NULL THEN 'token' ELSE passenger_id END AS passenger_id,
       CASE WHEN NOT erased THEN passenger_name END AS passenger_name,
       CASE WHEN NOT erased THEN contact_data END AS contact_data,
       erased
FROM marked
