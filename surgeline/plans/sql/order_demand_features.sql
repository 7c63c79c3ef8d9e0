-- Each order with its product's newest statistics row that ended within the day before it.
WITH stats AS (
    SELECT product_id, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
           time_bucket(INTERVAL 10 SECOND, "timestamp") + INTERVAL 10 SECOND AS window_end,
           CAST(CASE WHEN count(quantity) > 0 THEN sum(quantity) // count(quantity) END AS DOUBLE) AS avg_quantity
    FROM decoded_changes
    WHERE status = 'ok' AND op = 'c' AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT o.order_id, o.product_id, o.order_timestamp, s.window_start, s.avg_quantity,
       CAST(hour(s.window_start) AS INTEGER) AS hour_of_day
FROM shop_orders o ASOF LEFT JOIN (SELECT * FROM stats) s0 ON o.product_id = s0.product_id AND o.order_timestamp >= s0.window_end
LEFT JOIN stats s ON s.product_id = s0.product_id AND s.window_end = s0.window_end
     AND s.window_end >= o.order_timestamp - INTERVAL 1 DAY
