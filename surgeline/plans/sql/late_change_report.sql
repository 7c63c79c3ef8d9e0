-- Messages more than 10 seconds older than an earlier-offset message of their partition.
WITH positions AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp") = 1
), scanned AS (
    SELECT "partition", "offset", "timestamp",
           max(epoch_us("timestamp")) OVER (PARTITION BY "partition" ORDER BY "offset"
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - epoch_us("timestamp") AS lateness_us
    FROM positions
)
SELECT * FROM scanned WHERE lateness_us > 10000000
