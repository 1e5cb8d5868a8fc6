SELECT min(book_ref) AS first_book_ref, members, len(members)::INT AS party_size, count(*) AS booking_count
FROM (
  SELECT book_ref, list(DISTINCT passenger_id ORDER BY passenger_id) AS members
  FROM tickets
  WHERE passenger_id IS NOT NULL
  GROUP BY book_ref
)
WHERE len(members) >= 2
GROUP BY members
HAVING count(*) >= 2
