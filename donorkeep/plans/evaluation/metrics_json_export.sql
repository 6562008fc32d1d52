-- uses: part_metrics, cross_validation_summary
SELECT run_id, target_name, model_name, accuracy, precision, recall, f1, roc_auc, pr_auc,
       [[tn, fp], [fn, tp]] AS confusion_matrix, positive_rate_train, positive_rate_test,
       mean_value AS cv_roc_auc_mean, std_value AS cv_roc_auc_std
FROM part_metrics
JOIN (
    SELECT run_id, target_name, model_name,
           avg(outcome) FILTER (split_name = 'train') AS positive_rate_train,
           avg(outcome) FILTER (split_name = 'test') AS positive_rate_test
    FROM (SELECT DISTINCT * FROM past_predictions WHERE outcome IN (0, 1))
    GROUP BY ALL
) USING (run_id, target_name, model_name)
LEFT JOIN (SELECT * FROM cross_validation_summary WHERE metric = 'roc_auc') USING (run_id, target_name, model_name)
WHERE split_name = 'test'
