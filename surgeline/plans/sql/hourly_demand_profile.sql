-- Order count and mean quantity per product and UTC hour of day.
SELECT product_id, CAST(hour(order_timestamp) AS INTEGER) AS hour_of_day, count(*) AS n_orders,
       avg(quantity) AS avg_quantity
FROM shop_orders
WHERE product_id IS NOT NULL AND order_timestamp IS NOT NULL
GROUP BY ALL
