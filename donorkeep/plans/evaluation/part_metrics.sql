-- uses: ranked_predictions
SELECT run_id, target_name, model_name, split_name, fold_no,
       count(*) FILTER (outcome = 0 AND probability <= 0.5) AS tn,
       count(*) FILTER (outcome = 0 AND probability > 0.5) AS fp,
       count(*) FILTER (outcome = 1 AND probability <= 0.5) AS fn,
       count(*) FILTER (outcome = 1 AND probability > 0.5) AS tp,
       (tn + tp) / count(*) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
       avg((all_zeros - zeros_at_least + zeros_tied / 2) / nullif(all_zeros, 0)) FILTER (outcome = 1) AS roc_auc,
       avg(ones_at_least / (ones_at_least + zeros_at_least)) FILTER (outcome = 1) AS pr_auc
FROM ranked_predictions
GROUP BY run_id, target_name, model_name, split_name, fold_no
