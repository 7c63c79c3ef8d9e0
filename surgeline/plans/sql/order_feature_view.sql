-- Distinct extract rows with an order time, as typed order features.
SELECT DISTINCT order_id, order_timestamp AS event_timestamp, _loaded_at AS created_timestamp,
       CAST(product_id AS INTEGER) AS product_id, CAST(quantity AS INTEGER) AS quantity,
       CAST(total_amount AS FLOAT) AS total_amount
FROM order_snapshots WHERE order_timestamp IS NOT NULL
