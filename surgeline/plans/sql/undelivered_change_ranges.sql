WITH messages AS (
    SELECT DISTINCT ON ("partition", "offset") * FROM order_changes),
flagged AS (
    SELECT m.*, EXISTS (SELECT 1 FROM change_receipts r WHERE r."partition" = m."partition" AND r."offset" = m."offset") AS received
    FROM messages m),
numbered AS (
    SELECT *, count(*) FILTER (WHERE received) OVER (PARTITION BY "partition" ORDER BY "offset") AS earlier FROM flagged),
arrived AS (
    SELECT DISTINCT "partition", "timestamp", "key", "value" FROM flagged WHERE received)
SELECT n."partition", min(n."offset") AS first_offset, max(n."offset") AS last_offset, count(*) AS n_missing,
       min(n."timestamp") AS first_timestamp, max(n."timestamp") AS last_timestamp,
       count(*) FILTER (WHERE a."partition" IS NULL) AS n_lost
FROM numbered n LEFT JOIN arrived a ON a."partition" = n."partition" AND a."timestamp" = n."timestamp"
    AND a."key" = n."key" AND a."value" IS NOT DISTINCT FROM n."value"
WHERE NOT n.received
GROUP BY n."partition", n.earlier
