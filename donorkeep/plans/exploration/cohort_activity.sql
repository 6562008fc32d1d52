-- uses: dated_donations
SELECT DISTINCT donor_id, date_trunc('month', min(donation_date) OVER (PARTITION BY donor_id))::DATE AS cohort_month,
       date_diff('month', cohort_month, donation_date)::INT AS period_number
FROM dated_donations
