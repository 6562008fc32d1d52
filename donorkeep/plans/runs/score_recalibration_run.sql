-- uses: score_outcomes, donor_risk_tiers
-- The isotonic value at a point is the greatest, over all starts up to it, of the least mean to an end from it on.
WITH points AS MATERIALIZED (
    SELECT retention_probability AS p, count(*) AS n, sum(returned::INT) AS hits,
           sum(count(*)) OVER (ORDER BY p) AS n_so_far, sum(sum(returned::INT)) OVER (ORDER BY p) AS hits_so_far
    FROM score_outcomes GROUP BY p
), curve AS MATERIALIZED (
    SELECT p, max(least_mean) AS rate
    FROM (
        SELECT e.p, min((e.hits_so_far - s.hits_so_far + s.hits) / (e.n_so_far - s.n_so_far + s.n))
                    OVER (PARTITION BY s.p ORDER BY e.p DESC) AS least_mean
        FROM points s JOIN points e ON s.p <= e.p
    )
    GROUP BY p
)
SELECT *, CASE WHEN calibrated_probability >= 0.8e0 THEN 'High Retention'
               WHEN calibrated_probability >= 0.5e0 THEN 'Medium Risk'
               ELSE 'High Churn Risk' END AS calibrated_category
FROM (
    SELECT donor_id, retention_probability, risk_category,
           CASE WHEN retention_probability IS NOT NULL
                THEN coalesce((SELECT max(rate) FROM curve WHERE p <= retention_probability),
                              (SELECT min(rate) FROM curve)) END AS calibrated_probability
    FROM donor_risk_tiers
)
