-- uses: latest_donor_snapshot, donor_risk_tiers, rfm_segments
SELECT donor_id, retention_probability, coalesce(risk_category, 'High Churn Risk') AS risk_category,
       coalesce(nullif(list_filter([
           CASE WHEN retention_probability < 0.5e0 THEN 'SMS reminder with altruistic appeal' END,
           CASE WHEN is_first_donation = 1 THEN 'Post-donation counseling and thank-you follow-up' END,
           CASE WHEN retention_probability < 0.5e0 AND recency_days > 365
                THEN 'Personalized phone outreach' END,
           CASE WHEN retention_probability >= 0.5e0 AND retention_probability < 0.8e0
                THEN 'Personalized donation invitation' END,
           CASE WHEN camp_ratio >= 0.6e0 THEN 'Notify about nearby donation camps' END,
           CASE WHEN s.gender = 'Female' AND retention_probability < 0.7e0
                THEN 'Deferral-aware SMS with flexible scheduling' END,
           CASE WHEN total_donations >= 5 AND retention_probability >= 0.8e0
                THEN 'Recognition certificate and loyalty appreciation' END
       ], lambda text: text IS NOT NULL), []), ['Maintain standard engagement cadence']) AS recommended_interventions,
       recency_days
FROM latest_donor_snapshot s JOIN rfm_segments USING (donor_id) LEFT JOIN donor_risk_tiers USING (donor_id)
