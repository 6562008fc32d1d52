-- uses: holdout_thresholds
SELECT run_id, target_name, model_name, threshold,
       (ones_at_least + zeros_at_least)::BIGINT AS flagged_rows,
       ones_at_least / flagged_rows AS precision,
       ones_at_least / all_ones AS recall,
       2 * ones_at_least / (flagged_rows + all_ones) AS f1
FROM holdout_thresholds
WHERE point_no > 0 AND all_ones > 0
QUALIFY row_number() OVER (PARTITION BY run_id, target_name, model_name ORDER BY f1 DESC, threshold DESC) = 1
