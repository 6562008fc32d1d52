-- uses: donor_cards
SELECT * EXCLUDE (sheet_row)
FROM donor_cards
QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY sheet_row) = 1
