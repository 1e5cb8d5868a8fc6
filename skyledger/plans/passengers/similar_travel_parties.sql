WITH parties AS (
  SELECT min(book_ref) AS party, members
  FROM (
    SELECT book_ref, list(DISTINCT passenger_id ORDER BY passenger_id) AS members
    FROM tickets
    WHERE passenger_id IS NOT NULL
    GROUP BY book_ref
  )
  WHERE len(members) >= 3
  GROUP BY members
), listed AS (
  SELECT party, len(members) AS size, unnest(members) AS passenger_id FROM parties
)
SELECT a.party AS party_a, b.party AS party_b, count(*)::INT AS shared_members,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed a JOIN listed b ON a.passenger_id = b.passenger_id AND a.party < b.party
GROUP BY a.party, a.size, b.party, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
