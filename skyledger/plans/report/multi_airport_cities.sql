SELECT 10 AS id, city AS response FROM airports GROUP BY city HAVING count(airport_name) > 1
