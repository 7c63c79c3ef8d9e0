-- Orders, units and revenue per trimmed, lower-cased category and UTC order date.
SELECT lower(trim(p.category)) AS category, CAST(o.order_timestamp AS DATE) AS order_date, count(*) AS n_orders,
       CAST(sum(o.quantity) AS BIGINT) AS total_quantity, CAST(sum(o.total_amount) AS DECIMAL(20, 2)) AS revenue
FROM shop_orders o JOIN products p USING (product_id)
WHERE o.product_id IS NOT NULL AND o.order_timestamp IS NOT NULL
GROUP BY ALL
