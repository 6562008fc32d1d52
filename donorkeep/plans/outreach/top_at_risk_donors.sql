-- uses: rfm_segments, donor_risk_tiers
SELECT (row_number() OVER (ORDER BY retention_probability, donor_id))::INT AS risk_rank,
       donor_id, retention_probability,
       printf('%.1f%%', round_even(round(retention_probability * 1000, 9), 0) / 10) AS probability_text,
       segment,
       CASE WHEN retention_probability < 0.5e0 THEN 'SMS reminder / Phone outreach'
            WHEN retention_probability < 0.8e0 THEN 'Personalized invitation'
            ELSE 'Loyalty appreciation' END AS intervention
FROM rfm_segments JOIN donor_risk_tiers USING (donor_id)
WHERE retention_probability IS NOT NULL
QUALIFY risk_rank <= 10
