-- uses: clean_donors, clean_donations
SELECT donor_id, registration_date, donor_status
FROM clean_donors ANTI JOIN clean_donations USING (donor_id)
