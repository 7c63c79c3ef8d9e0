-- Product windows of 10 seconds with at least 20 inserted orders.
SELECT product_id, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start, count(*) AS n_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM decoded_changes
WHERE status = 'ok' AND op = 'c' AND product_id IS NOT NULL
GROUP BY ALL HAVING count(*) >= 20
