-- uses: ranked_predictions
SELECT DISTINCT run_id, target_name, model_name,
       dense_rank() OVER (PARTITION BY run_id, target_name, model_name ORDER BY probability DESC) AS point_no,
       probability AS threshold, ones_at_least, zeros_at_least, all_ones, all_zeros
FROM ranked_predictions
WHERE split_name = 'test'
UNION
SELECT run_id, target_name, model_name, 0, NULL, 0, 0, all_ones, all_zeros
FROM ranked_predictions
WHERE split_name = 'test'
