-- uses: register_entries
SELECT * EXCLUDE (sheet_row, entered_at)
FROM register_entries
QUALIFY row_number() OVER (PARTITION BY donation_id ORDER BY sheet_row) = 1
