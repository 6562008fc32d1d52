-- uses: daily_risk_tiers
SELECT donor_id, scored_on, retention_probability, risk_category,
       lag(risk_category) OVER (PARTITION BY donor_id ORDER BY scored_on) AS previous_risk_category,
       CASE previous_risk_category WHEN 'High Retention' THEN risk_category <> 'High Retention'
                                   WHEN 'Medium Risk' THEN risk_category = 'High Churn Risk'
                                   ELSE false END AS slipped
FROM daily_risk_tiers
QUALIFY scored_on = max(scored_on) OVER (PARTITION BY donor_id)
