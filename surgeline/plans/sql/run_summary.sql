-- Every run with its integer parameters and the accuracy of its last logged step.
WITH p AS (
    SELECT run_id,
           max(CASE WHEN key = 'n_estimators' AND regexp_full_match(trim(value), '[+-]?[0-9]+') THEN CAST(trim(value) AS INTEGER) END) AS n_estimators,
           max(CASE WHEN key = 'max_depth' AND regexp_full_match(trim(value), '[+-]?[0-9]+') THEN CAST(trim(value) AS INTEGER) END) AS max_depth
    FROM (SELECT DISTINCT run_id, key, value FROM run_params) GROUP BY run_id
), m AS (
    SELECT run_id, arg_max(value, (step, logged_at)) AS accuracy FROM run_metrics WHERE key = 'accuracy' GROUP BY run_id
)
SELECT r.run_id, r.experiment, r.status, r.start_time, p.n_estimators, p.max_depth, m.accuracy
FROM model_runs r LEFT JOIN p USING (run_id) LEFT JOIN m USING (run_id)
