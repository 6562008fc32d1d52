-- uses: holdout_thresholds
SELECT run_id, target_name, model_name, point_no, threshold,
       zeros_at_least / nullif(all_zeros, 0) AS false_positive_rate,
       ones_at_least / nullif(all_ones, 0) AS true_positive_rate
FROM holdout_thresholds
