SELECT DISTINCT change_id, flight_id, change_type, changed_at, status,
       (timezone('UTC', changed_at) + INTERVAL 3 HOUR)::DATE AS change_date,
       epoch_us(received_at) - epoch_us(changed_at) > 600000000 AS late
FROM flight_changes
