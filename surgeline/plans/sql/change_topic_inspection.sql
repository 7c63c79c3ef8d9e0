-- Per message: status (tombstone, corrupt, delete, ok), op, order id and quantity.
SELECT "partition", "offset",
       CASE WHEN status = 'ok' AND op = 'd' THEN 'delete' ELSE status END AS status,
       CASE WHEN status = 'ok' THEN op END AS op,
       CASE WHEN status = 'ok' THEN order_id END AS order_id,
       CASE WHEN status = 'ok' THEN quantity END AS quantity
FROM decoded_changes
