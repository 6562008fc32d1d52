-- uses: parsed_cells
SELECT cells.*
FROM (
    SELECT 'donor_master' AS table_name, sheet_row,
           unnest(['age', 'registration_date', 'last_donation_date']) AS column_name, donor_id AS record_id,
           unnest([age, registration_date, last_donation_date]) AS raw_text
    FROM donor_master
    UNION ALL
    SELECT 'donation_register', sheet_row, unnest(['donation_date', 'units_collected']), donation_id,
           unnest([donation_date, units_collected])
    FROM donation_register
) cells
JOIN parsed_cells ON cell = raw_text
WHERE CASE WHEN column_name LIKE '%date' THEN as_date IS NULL ELSE as_number IS NULL END
