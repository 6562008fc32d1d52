-- uses: clean_donors, aligned_donations
SELECT *,
       CASE WHEN master_date IS NULL THEN 'missing_in_master'
            WHEN register_date IS NULL THEN 'missing_in_register'
            WHEN master_date < register_date THEN 'master_behind'
            ELSE 'master_ahead' END AS finding,
       (register_date - master_date)::INT AS days_behind
FROM (
    SELECT donor_id, last_donation_date AS master_date,
           (SELECT max(donation_date) FROM aligned_donations WHERE donor_id = d.donor_id) AS register_date
    FROM clean_donors d
)
WHERE master_date IS DISTINCT FROM register_date
