-- uses: part_metrics
SELECT run_id, target_name, model_name, metric, count(x) AS folds, avg(x) AS mean_value, stddev_pop(x) AS std_value
FROM (SELECT *, pr_auc AS average_precision FROM part_metrics WHERE fold_no IS NOT NULL)
UNPIVOT INCLUDE NULLS (x FOR metric IN (accuracy, "precision", recall, f1, roc_auc, average_precision))
GROUP BY run_id, target_name, model_name, metric
