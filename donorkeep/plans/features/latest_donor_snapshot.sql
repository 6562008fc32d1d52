-- uses: observation_dataset
SELECT * FROM observation_dataset
QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY anchor_date DESC, donation_id DESC) = 1
