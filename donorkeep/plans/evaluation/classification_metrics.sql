-- uses: part_metrics
SELECT run_id, target_name, model_name, tn, fp, fn, tp, accuracy, precision, recall, f1
FROM part_metrics
WHERE split_name = 'test'
