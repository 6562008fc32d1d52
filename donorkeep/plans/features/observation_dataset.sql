-- uses: donation_gap_features, trailing_donation_counts, channel_volume_features
-- uses: tenure_age_features, retention_churn_labels
SELECT donor_id, donation_id, anchor_date, gender, clean_donors.age, blood_group,
       donation_frequency AS donation_frequency_label, donor_status AS donor_status_label,
       days_since_registration, days_since_last_donation, total_donations,
       donations_last_3_months, donations_last_6_months, donations_last_12_months,
       avg_gap_days, std_gap_days, min_gap_days, max_gap_days, tenure_days, years_as_donor,
       camp_donation_count, walkin_donation_count, camp_ratio, walkin_ratio,
       total_units_donated, average_units_per_donation, donation_velocity, recent_activity_score,
       is_first_donation, donation_type_whole_blood_share, retained_180, churn_365, age_group
FROM donation_gap_features
JOIN trailing_donation_counts USING (donation_id, donor_id, anchor_date)
JOIN channel_volume_features USING (donation_id, donor_id, anchor_date)
JOIN tenure_age_features USING (donation_id, donor_id, anchor_date)
JOIN retention_churn_labels USING (donation_id, donor_id, anchor_date)
JOIN clean_donors USING (donor_id)
