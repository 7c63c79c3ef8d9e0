-- The newest finished run with a saved model of the pricing experiment, ties broken by the smallest run id.
SELECT run_id, start_time, model_path FROM model_runs
WHERE experiment = 'demand_pricing_model' AND status = 'FINISHED' AND model_path IS NOT NULL
ORDER BY start_time DESC, run_id LIMIT 1
