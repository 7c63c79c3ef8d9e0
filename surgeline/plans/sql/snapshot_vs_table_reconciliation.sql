-- Orders whose latest extract disagrees with the current orders table.
WITH latest AS (
    SELECT * FROM order_snapshots QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1
)
SELECT coalesce(t.order_id, l.order_id) AS order_id,
       CASE WHEN l.order_id IS NULL THEN 'only_in_table' WHEN t.order_id IS NULL THEN 'only_in_snapshots'
            ELSE 'value_mismatch' END AS kind,
       l._loaded_at
FROM shop_orders t FULL JOIN latest l ON t.order_id = l.order_id
WHERE l.order_id IS NULL OR t.order_id IS NULL OR t.product_id IS DISTINCT FROM l.product_id
   OR t.quantity IS DISTINCT FROM l.quantity OR t.total_amount IS DISTINCT FROM l.total_amount
   OR t.order_timestamp IS DISTINCT FROM l.order_timestamp
