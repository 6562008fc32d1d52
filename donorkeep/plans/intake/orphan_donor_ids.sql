-- uses: clean_donations
SELECT donor_id, count(*) AS donations,
       min(donation_date) AS first_donation_date, max(donation_date) AS last_donation_date
FROM clean_donations
WHERE donor_id IS NOT NULL AND donor_id NOT IN (SELECT donor_id FROM donor_master)
GROUP BY donor_id
