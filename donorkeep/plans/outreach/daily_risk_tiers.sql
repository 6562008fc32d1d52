SELECT donor_id, score_id, scored_on,
       CASE WHEN probability BETWEEN 0 AND 1 AND NOT isnan(probability) THEN probability END AS retention_probability,
       CASE WHEN retention_probability >= 0.8e0 THEN 'High Retention'
            WHEN retention_probability >= 0.5e0 THEN 'Medium Risk'
            ELSE 'High Churn Risk' END AS risk_category
FROM donor_scores
WHERE donor_id IS NOT NULL AND scored_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY donor_id, scored_on ORDER BY score_id DESC) = 1
