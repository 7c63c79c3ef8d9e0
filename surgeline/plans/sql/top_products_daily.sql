-- The five products with the most units per UTC order date.
WITH daily AS (
    SELECT CAST(order_timestamp AS DATE) AS order_date, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM shop_orders WHERE product_id IS NOT NULL AND order_timestamp IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY order_date ORDER BY total_quantity DESC, product_id) AS INTEGER) AS rank
    FROM daily
)
SELECT order_date, rank, product_id, total_quantity FROM ranked WHERE rank <= 5
