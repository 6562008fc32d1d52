-- uses: dated_donations
SELECT * FROM dated_donations WHERE collection_source = 'Camp' AND camp_id IS NOT NULL
