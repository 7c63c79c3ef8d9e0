-- Messages per minute of message time and label (op, tombstone, corrupt or missing_op).
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       CASE WHEN status = 'ok' THEN coalesce(op, 'missing_op') ELSE status END AS label,
       count(*) AS n_messages
FROM decoded_changes GROUP BY ALL
