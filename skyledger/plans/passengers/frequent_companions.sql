WITH members AS (
  SELECT book_ref, passenger_id, count(*) OVER (PARTITION BY passenger_id) AS bookings
  FROM (SELECT DISTINCT book_ref, passenger_id FROM tickets)
)
SELECT a.passenger_id AS passenger_a, b.passenger_id AS passenger_b, count(*) AS shared_bookings,
       count(*) / (a.bookings + b.bookings - count(*)) AS affinity
FROM members a JOIN members b ON a.book_ref = b.book_ref AND a.passenger_id < b.passenger_id
GROUP BY a.passenger_id, a.bookings, b.passenger_id, b.bookings
HAVING count(*) >= 2
