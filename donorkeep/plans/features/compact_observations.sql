-- uses: observation_dataset
SELECT donor_id, donation_id, anchor_date, gender, age, blood_group, days_since_registration,
       CASE WHEN total_donations = 1 THEN -1 ELSE days_since_last_donation END AS days_since_last_donation,
       total_donations, donations_last_6_months, coalesce(avg_gap_days, -1) AS avg_gap_days,
       camp_ratio, total_units_donated, is_first_donation, retained_180, churn_365, age_group
FROM observation_dataset
