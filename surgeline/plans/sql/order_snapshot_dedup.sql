-- The extracts with exact repeated rows removed.
SELECT DISTINCT * FROM order_snapshots
