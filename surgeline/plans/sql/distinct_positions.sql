-- One row per topic position.
SELECT * FROM order_changes
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
