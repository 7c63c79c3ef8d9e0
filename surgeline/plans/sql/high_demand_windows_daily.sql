-- Per product and UTC day: statistics windows, windows with average above 10, and their share.
WITH stats AS (
    SELECT product_id, time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
           CAST(CASE WHEN count(quantity) > 0 THEN sum(quantity) // count(quantity) END AS DOUBLE) AS avg_quantity
    FROM decoded_changes WHERE status = 'ok' AND op = 'c' AND product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id, CAST(window_start AS DATE) AS window_date, count(*) AS n_windows,
       count(*) FILTER (WHERE avg_quantity > 10) AS n_high,
       count(*) FILTER (WHERE avg_quantity > 10) / count(*) AS high_share
FROM stats GROUP BY ALL
