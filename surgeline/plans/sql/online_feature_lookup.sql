-- Current online features for every requested order id, NULL when unknown.
WITH feats AS (
    SELECT DISTINCT order_id, order_timestamp AS event_timestamp, _loaded_at AS created_timestamp,
           CAST(product_id AS INTEGER) AS product_id, CAST(quantity AS INTEGER) AS quantity,
           CAST(total_amount AS FLOAT) AS total_amount
    FROM order_snapshots
    WHERE order_timestamp >= TIMESTAMPTZ '2024-05-01 00:00:00+00' AND order_timestamp < TIMESTAMPTZ '2024-05-29 00:00:00+00'
), online AS (
    SELECT * FROM feats QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_timestamp DESC, created_timestamp DESC) = 1
)
SELECT r.order_id, o.product_id, o.quantity, o.total_amount FROM feature_requests r LEFT JOIN online o USING (order_id)
