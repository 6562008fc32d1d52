-- uses: part_metrics
SELECT run_id, target_name, model_name, fn + tp AS positives, tn + fp AS negatives, roc_auc, pr_auc
FROM part_metrics
WHERE split_name = 'test'
