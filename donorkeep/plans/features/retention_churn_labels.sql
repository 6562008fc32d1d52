-- uses: days_to_return
SELECT donation_id, donor_id, anchor_date,
       CASE WHEN days_to_horizon < 180 THEN NULL WHEN days_to_return <= 180 THEN 1 ELSE 0 END AS retained_180,
       CASE WHEN days_to_horizon < 365 THEN NULL WHEN days_to_return <= 365 THEN 0 ELSE 1 END AS churn_365
FROM days_to_return
