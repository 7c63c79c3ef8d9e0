-- Integer average quantity per product and 10-second window of order time, May 1 to May 29 2024 UTC.
SELECT product_id, time_bucket(INTERVAL 10 SECOND, order_timestamp) AS window_start,
       time_bucket(INTERVAL 10 SECOND, order_timestamp) + INTERVAL 10 SECOND AS window_end,
       CAST(sum(quantity) // count(quantity) AS DOUBLE) AS avg_quantity
FROM shop_orders
WHERE product_id IS NOT NULL AND order_timestamp >= TIMESTAMPTZ '2024-05-01 00:00:00+00'
  AND order_timestamp < TIMESTAMPTZ '2024-05-29 00:00:00+00'
GROUP BY ALL
