WITH links AS (
  SELECT DISTINCT departure_city AS src, arrival_city AS dst,
         date_trunc('month', timezone('UTC', scheduled_departure) + INTERVAL 3 HOUR)::DATE AS flight_month
  FROM flights_v
  WHERE status <> 'Cancelled' AND departure_city <> arrival_city
), active AS (
  SELECT src AS city, flight_month FROM links UNION SELECT dst, flight_month FROM links
), neighbours AS (
  SELECT *,
         coalesce((SELECT list(dst) FROM links l WHERE src = city AND l.flight_month = a.flight_month), []) AS outgoing,
         coalesce((SELECT list(src) FROM links l WHERE dst = city AND l.flight_month = a.flight_month), []) AS incoming,
         coalesce((SELECT list(dst) FROM links l
                   WHERE src = city AND l.flight_month = a.flight_month - INTERVAL 1 MONTH), []) AS earlier
  FROM active a
)
SELECT city, flight_month,
       len(outgoing) AS destinations,
       len(incoming) AS origins,
       len(outgoing) - len(list_intersect(outgoing, incoming)) AS one_way,
       len(outgoing) - len(list_intersect(outgoing, earlier)) AS gained,
       len(earlier) - len(list_intersect(outgoing, earlier)) AS lost
FROM neighbours
