-- Messages whose key and value bytes occur at two or more positions.
WITH positions AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
)
SELECT decode("key") AS "key", arg_min("partition", ("partition", "offset")) AS first_partition,
       arg_min("offset", ("partition", "offset")) AS first_offset, count(*) AS n_copies
FROM positions WHERE "value" IS NOT NULL
GROUP BY "key", "value" HAVING count(*) >= 2
