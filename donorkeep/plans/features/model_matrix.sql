-- uses: observation_dataset
SELECT target_name, donation_id, label,
       * EXCLUDE (target_name, donation_id, label, donor_id, anchor_date, donor_status_label,
                  age, gender, blood_group, age_group, donation_frequency_label),
       age, gender, blood_group, age_group, donation_frequency_label
FROM observation_dataset UNPIVOT (label FOR target_name IN (retained_180, churn_365))
