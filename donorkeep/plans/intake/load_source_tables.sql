-- The outer joins give an empty sheet one row of nulls, so that its columns are listed too.
WITH cells AS (
    SELECT 'donor_master' AS table_name, * FROM (
        SELECT sheet_row IS NOT NULL AS is_row, {'text': COLUMNS(t.*)::VARCHAR, 'type': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN donor_master t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'donation_register' AS table_name, * FROM (
        SELECT sheet_row IS NOT NULL AS is_row, {'text': COLUMNS(t.*)::VARCHAR, 'type': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN donation_register t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'patient_master' AS table_name, * FROM (
        SELECT sheet_row IS NOT NULL AS is_row, {'text': COLUMNS(t.*)::VARCHAR, 'type': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN patient_master t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'hospital_master' AS table_name, * FROM (
        SELECT sheet_row IS NOT NULL AS is_row, {'text': COLUMNS(t.*)::VARCHAR, 'type': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN hospital_master t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'blood_issue_register' AS table_name, * FROM (
        SELECT sheet_row IS NOT NULL AS is_row, {'text': COLUMNS(t.*)::VARCHAR, 'type': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN blood_issue_register t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
    UNION ALL
    SELECT 'monthly_inventory' AS table_name, * FROM (
        SELECT sheet_row IS NOT NULL AS is_row, {'text': COLUMNS(t.*)::VARCHAR, 'type': typeof(COLUMNS(t.*))}
        FROM (SELECT 1) LEFT JOIN monthly_inventory t ON true
    ) UNPIVOT (cell FOR column_name IN (COLUMNS(* EXCLUDE is_row)))
)
SELECT table_name, column_name,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND cell.text IS NULL) AS null_count,
       count(DISTINCT cell.text) AS distinct_count,
       CASE WHEN any_value(cell.type) = 'VARCHAR' THEN coalesce(sum(length(cell.text)), 0)::BIGINT END AS total_chars
FROM cells
GROUP BY table_name, column_name
