-- uses: usable_predictions
-- A part is a model's test rows, or the train rows of one of its folds.
SELECT *,
       sum(outcome) OVER at_least AS ones_at_least,
       sum(1 - outcome) OVER at_least AS zeros_at_least,
       sum(1 - outcome) OVER (part ORDER BY probability RANGE CURRENT ROW) AS zeros_tied,
       sum(outcome) OVER part AS all_ones,
       sum(1 - outcome) OVER part AS all_zeros
FROM (SELECT * REPLACE (CASE WHEN split_name = 'train' THEN fold_no END AS fold_no) FROM usable_predictions)
WINDOW part AS (PARTITION BY run_id, target_name, model_name, split_name, fold_no),
       at_least AS (PARTITION BY run_id, target_name, model_name, split_name, fold_no ORDER BY probability DESC)
