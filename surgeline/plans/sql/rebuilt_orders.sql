-- The orders table rebuilt from the log: per order the change with the greatest log position wins.
WITH latest AS (
    SELECT * FROM decoded_changes
    WHERE status = 'ok' AND op IN ('r', 'c', 'u', 'd') AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC NULLS LAST, "offset" DESC) = 1
)
SELECT order_id, product_id, quantity, total_amount_exact AS total_amount, order_timestamp
FROM latest WHERE op <> 'd'
