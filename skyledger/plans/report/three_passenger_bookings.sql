SELECT 4 AS id, concat_ws('|', book_ref, passenger_id, passenger_name, contact_data) AS response
FROM tickets
QUALIFY count(passenger_id) OVER (PARTITION BY book_ref) = 3
