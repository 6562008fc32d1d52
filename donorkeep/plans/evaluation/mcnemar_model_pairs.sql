-- uses: usable_predictions
-- The tail is 2 * phi(z) times the integral of exp(-z * u - u^2 / 2) over u >= 0, taken by Simpson's rule.
WITH verdicts AS (
    SELECT *, (probability > 0.5)::INT = outcome AS correct FROM usable_predictions WHERE split_name = 'test'
), pairs AS (
    SELECT run_id, target_name, a.model_name AS model_a, b.model_name AS model_b,
           count(*) FILTER (a.correct AND b.correct) AS both_correct,
           count(*) FILTER (a.correct AND NOT b.correct) AS only_a_correct,
           count(*) FILTER (NOT a.correct AND b.correct) AS only_b_correct,
           count(*) FILTER (NOT a.correct AND NOT b.correct) AS both_wrong,
           pow(abs(only_a_correct - only_b_correct) - 1, 2) / nullif(only_a_correct + only_b_correct, 0) AS statistic,
           sqrt(statistic) AS z,
           0.004 / (z + 4) AS h
    FROM verdicts a JOIN verdicts b USING (run_id, target_name, case_id)
    WHERE a.model_name < b.model_name
    GROUP BY run_id, target_name, model_a, model_b
), tails AS (
    SELECT *, sqrt(2 / pi()) * exp(-statistic / 2) * h / 3 * (1 + list_sum(list_transform(
                  range(1, 10000), lambda i: (2 + 2 * (i % 2)) * exp(-z * i * h - pow(i * h, 2) / 2)))) AS tail
    FROM pairs
)
SELECT * EXCLUDE (z, h, tail), CASE WHEN tail < 1e-300 THEN 0 ELSE tail END AS p_value FROM tails
