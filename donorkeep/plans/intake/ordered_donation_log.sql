-- uses: clean_donations
SELECT donation_id,
       row_number() OVER (ORDER BY donor_id NULLS LAST, donation_date NULLS LAST, donation_id) - 1 AS log_position,
       donor_id, donation_date, units_collected
FROM clean_donations
