-- uses: dated_donations, clean_donors
SELECT donation_id, donor_id, donation_date AS anchor_date, age,
       CASE WHEN age >= 0 AND age <= 25 THEN '18-25'
            WHEN age > 25 AND age <= 35 THEN '26-35'
            WHEN age > 35 AND age <= 45 THEN '36-45'
            WHEN age > 45 AND age <= 60 THEN '46-60'
            WHEN age > 60 AND age <= 120 THEN '60+' END AS age_group,
       (donation_date - registration_date)::INT AS tenure_days,
       CASE WHEN tenure_days IS NOT NULL THEN greatest(tenure_days, 0) END AS days_since_registration,
       tenure_days / 365.25e0 AS years_as_donor,
       CASE WHEN tenure_days IS NOT NULL
            THEN count(*) OVER history * 365.25e0 / greatest(tenure_days, 1) END AS donation_velocity
FROM dated_donations JOIN clean_donors USING (donor_id)
WINDOW history AS (PARTITION BY donor_id ORDER BY donation_date, donation_id ROWS UNBOUNDED PRECEDING)
