-- uses: compact_observations
SELECT target_name, donation_id, donor_id, label,
       days_since_registration, days_since_last_donation, total_donations, donations_last_6_months,
       avg_gap_days, camp_ratio, total_units_donated, is_first_donation, age, gender, blood_group, age_group
FROM compact_observations UNPIVOT (label FOR target_name IN (retained_180, churn_365))
