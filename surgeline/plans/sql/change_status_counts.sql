-- Messages per (status, op).
SELECT status, CASE WHEN status = 'ok' THEN op END AS op, count(*) AS n_messages FROM decoded_changes GROUP BY ALL
