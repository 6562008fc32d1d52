-- uses: clean_donations
SELECT * FROM clean_donations WHERE donor_id IN (SELECT donor_id FROM donor_master)
