-- uses: register_entries
SELECT * EXCLUDE (entered_at) FROM register_entries QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY donation_id)
