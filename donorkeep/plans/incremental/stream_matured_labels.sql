-- uses: retention_churn_labels
SELECT target_name, donation_id, donor_id, anchor_date + if(target_name = 'retained_180', 180, 365) AS matured_on, label
FROM retention_churn_labels UNPIVOT (label FOR target_name IN (retained_180, churn_365))
