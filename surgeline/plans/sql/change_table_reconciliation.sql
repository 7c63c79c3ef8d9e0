-- Orders where the state rebuilt from the log and the current table disagree.
WITH latest AS (
    SELECT * FROM decoded_changes
    WHERE status = 'ok' AND op IN ('r', 'c', 'u', 'd') AND order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY lsn DESC NULLS LAST, "offset" DESC) = 1
), rebuilt AS (
    SELECT order_id, product_id, quantity, total_amount_exact AS total_amount, order_timestamp FROM latest WHERE op <> 'd'
), cmp AS (
    SELECT coalesce(r.order_id, t.order_id) AS order_id, r.order_id IS NOT NULL AS in_r, t.order_id IS NOT NULL AS in_t,
           list_filter([CASE WHEN r.product_id IS DISTINCT FROM t.product_id THEN 'product_id' END,
                        CASE WHEN r.quantity IS DISTINCT FROM t.quantity THEN 'quantity' END,
                        CASE WHEN r.total_amount IS DISTINCT FROM t.total_amount THEN 'total_amount' END,
                        CASE WHEN r.order_timestamp IS DISTINCT FROM t.order_timestamp THEN 'order_timestamp' END],
                       lambda x: x IS NOT NULL) AS mismatched
    FROM rebuilt r FULL JOIN shop_orders t ON r.order_id = t.order_id
)
SELECT order_id,
       CASE WHEN NOT in_r THEN 'missing_in_changes' WHEN NOT in_t THEN 'missing_in_table' ELSE 'value_mismatch' END AS kind,
       CASE WHEN in_r AND in_t THEN mismatched ELSE []::VARCHAR[] END AS mismatched
FROM cmp WHERE NOT in_r OR NOT in_t OR len(mismatched) > 0
