-- Each order's row from the latest extract loaded at or before 2024-05-15 00:00 UTC.
SELECT order_id, product_id, quantity, total_amount, order_timestamp, _loaded_at
FROM order_snapshots
WHERE _loaded_at <= TIMESTAMPTZ '2024-05-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1
