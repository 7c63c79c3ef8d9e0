-- Statistics rows as model features: product, window start, average quantity, UTC hour of the window.
WITH stats AS (
    SELECT product_id, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
           CAST(CASE WHEN count(quantity) > 0 THEN sum(quantity) // count(quantity) END AS DOUBLE) AS avg_quantity
    FROM decoded_changes WHERE status = 'ok' AND op = 'c' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, window_start, avg_quantity, CAST(hour(window_start) AS INTEGER) AS hour_of_day FROM stats
