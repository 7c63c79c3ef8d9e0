-- Every distinct topic position decoded into status, op, source time and typed order fields.
SELECT "partition", "offset", "timestamp", status, op, source_ts_ms, order_id, product_id, quantity, total_amount,
       order_timestamp
FROM decoded_changes
