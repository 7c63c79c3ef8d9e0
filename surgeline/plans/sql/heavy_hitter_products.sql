-- The ten products with the most inserted orders and their share of all counted inserts.
WITH counts AS (
    SELECT product_id, count(*) AS n_orders FROM decoded_changes
    WHERE status = 'ok' AND op = 'c' AND product_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY n_orders DESC, product_id) AS INTEGER) AS rank, product_id, n_orders,
           n_orders / sum(n_orders) OVER () AS share
    FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
