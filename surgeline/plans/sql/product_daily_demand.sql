-- Orders, units and exact revenue per product and UTC order date.
SELECT product_id, CAST(order_timestamp AS DATE) AS order_date, count(*) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(total_amount) AS DECIMAL(20, 2)) AS revenue
FROM shop_orders
WHERE product_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY ALL
