-- For each request row, the newest feature row of its order within one day before the request time.
WITH feats AS (
    SELECT DISTINCT order_id, order_timestamp AS event_timestamp, _loaded_at AS created_timestamp,
           CAST(product_id AS INTEGER) AS product_id, CAST(quantity AS INTEGER) AS quantity,
           CAST(total_amount AS FLOAT) AS total_amount
    FROM order_snapshots WHERE order_timestamp IS NOT NULL
), req AS (SELECT row_number() OVER () AS rid, order_id, event_timestamp FROM feature_requests),
matched AS (
    SELECT r.rid, r.order_id, r.event_timestamp, f.product_id, f.quantity, f.total_amount,
           row_number() OVER (PARTITION BY r.rid ORDER BY f.event_timestamp DESC NULLS LAST, f.created_timestamp DESC NULLS LAST) AS rn
    FROM req r LEFT JOIN feats f ON r.order_id = f.order_id AND f.event_timestamp <= r.event_timestamp
         AND f.event_timestamp >= r.event_timestamp - INTERVAL 1 DAY
)
SELECT order_id, event_timestamp, product_id, quantity, total_amount FROM matched WHERE rn = 1
