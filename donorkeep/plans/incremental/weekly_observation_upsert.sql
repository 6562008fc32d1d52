-- uses: observation_dataset
WITH kept_before AS (
    SELECT * FROM register_entries
    WHERE entered_at IS NULL OR entered_at <= (SELECT max(entered_at) FROM register_entries) - INTERVAL 7 DAY
    QUALIFY sheet_row = min(sheet_row) OVER (PARTITION BY donation_id)
)
SELECT *, donation_id NOT IN (SELECT donation_id FROM kept_before SEMI JOIN donor_master USING (donor_id)
                              WHERE donation_date IS NOT NULL) AS is_new
FROM observation_dataset
