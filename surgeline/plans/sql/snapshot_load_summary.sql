-- Rows, distinct orders, new orders and changed orders per extract.
WITH rows_ AS (SELECT DISTINCT * FROM order_snapshots),
flagged AS (
    SELECT *, lag(struct_pack(product_id, quantity, total_amount, order_timestamp))
                  OVER (PARTITION BY order_id ORDER BY _loaded_at) AS prev,
              row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at) = 1 AS first_seen
    FROM rows_
)
SELECT _loaded_at, count(*) AS n_rows, count(DISTINCT order_id) AS n_orders,
       count(*) FILTER (WHERE first_seen) AS n_new,
       count(*) FILTER (WHERE prev IS NOT NULL AND (prev.product_id IS DISTINCT FROM product_id
            OR prev.quantity IS DISTINCT FROM quantity OR prev.total_amount IS DISTINCT FROM total_amount
            OR prev.order_timestamp IS DISTINCT FROM order_timestamp)) AS n_changed
FROM flagged GROUP BY _loaded_at
