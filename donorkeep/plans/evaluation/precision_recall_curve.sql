-- uses: holdout_thresholds
SELECT run_id, target_name, model_name, point_no, threshold,
       CASE WHEN point_no = 0 THEN 1 ELSE ones_at_least / (ones_at_least + zeros_at_least) END AS precision,
       ones_at_least / nullif(all_ones, 0) AS recall
FROM holdout_thresholds
