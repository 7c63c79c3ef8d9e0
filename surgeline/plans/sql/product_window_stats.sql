-- Integer average quantity per product and 10-second window of the message clock, creates only.
SELECT product_id,
       time_bucket(INTERVAL 10 SECOND, "timestamp") AS window_start,
       time_bucket(INTERVAL 10 SECOND, "timestamp") + INTERVAL 10 SECOND AS window_end,
       CAST(CASE WHEN count(quantity) > 0 THEN sum(quantity) // count(quantity) END AS DOUBLE) AS avg_quantity
FROM decoded_changes
WHERE status = 'ok' AND op = 'c' AND product_id IS NOT NULL
GROUP BY ALL
