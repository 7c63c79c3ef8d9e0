-- Change events between the first full extract and the current orders table.
WITH old AS (
    SELECT DISTINCT order_id, product_id, quantity, total_amount, order_timestamp FROM order_snapshots
    WHERE _loaded_at = (SELECT min(_loaded_at) FROM order_snapshots)
), cmp AS (
    SELECT n.order_id AS n_id, o.order_id AS o_id, n.product_id AS n_p, o.product_id AS o_p, n.quantity AS n_q,
           o.quantity AS o_q, n.total_amount AS n_a, o.total_amount AS o_a, n.order_timestamp AS n_t, o.order_timestamp AS o_t
    FROM shop_orders n FULL JOIN old o ON n.order_id = o.order_id
)
SELECT CASE WHEN o_id IS NULL THEN 'c' WHEN n_id IS NULL THEN 'd' ELSE 'u' END AS op,
       coalesce(n_id, o_id) AS order_id,
       CASE WHEN n_id IS NULL THEN o_p ELSE n_p END AS product_id,
       CASE WHEN n_id IS NULL THEN o_q ELSE n_q END AS quantity,
       CASE WHEN n_id IS NULL THEN o_a ELSE n_a END AS total_amount,
       CASE WHEN n_id IS NULL THEN o_t ELSE n_t END AS order_timestamp
FROM cmp
WHERE o_id IS NULL OR n_id IS NULL OR n_p IS DISTINCT FROM o_p OR n_q IS DISTINCT FROM o_q
   OR n_a IS DISTINCT FROM o_a OR n_t IS DISTINCT FROM o_t
