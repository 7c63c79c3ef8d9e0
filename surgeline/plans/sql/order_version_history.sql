-- Every version of every order, valid until the next change of the order by log position.
WITH single AS (
    SELECT * FROM decoded_changes
    WHERE status = 'ok' AND op IN ('r', 'c', 'u', 'd') AND order_id IS NOT NULL AND lsn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, lsn ORDER BY "offset" DESC) = 1
), spans AS (
    SELECT order_id, lsn, op, product_id, quantity, total_amount_exact AS total_amount, order_timestamp,
           CAST(make_timestamp(commit_ms * 1000) AS TIMESTAMPTZ) AS valid_from,
           lead(CAST(make_timestamp(commit_ms * 1000) AS TIMESTAMPTZ)) OVER (PARTITION BY order_id ORDER BY lsn) AS valid_to
    FROM single
)
SELECT * FROM spans WHERE op <> 'd'
