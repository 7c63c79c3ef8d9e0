-- The newest run of the pricing experiment (exact name), ties broken by the smallest run id.
SELECT run_id, status, start_time, model_path FROM model_runs
WHERE experiment = 'demand_pricing_model'
ORDER BY start_time DESC, run_id LIMIT 1
