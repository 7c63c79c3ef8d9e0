-- Inserted orders with four typed fields and the message clock.
SELECT "partition", "offset", order_id, product_id, quantity, total_amount, "timestamp" AS proc_time
FROM decoded_changes WHERE status = 'ok' AND op = 'c'
