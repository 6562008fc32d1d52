-- uses: score_outcomes
SELECT scored_on, risk_category, count(*) AS scored_donors, count(*) FILTER (returned) AS returned_donors,
       avg(retention_probability) AS predicted_rate, avg(returned::INT) AS actual_rate
FROM score_outcomes
GROUP BY scored_on, risk_category
