-- uses: latest_donor_snapshot, numeric_feature_statistics, category_feature_levels
WITH cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM latest_donor_snapshot)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE donor_id)))
)
SELECT donor_id, 'num__' || feature AS encoded_name,
       (coalesce(try_cast(cell AS DOUBLE), fill_value) - mean_value) / scale_value AS encoded_value
FROM cells JOIN numeric_feature_statistics USING (feature)
UNION ALL
SELECT donor_id, encoded_name, coalesce(cell = category, is_fill)::DOUBLE
FROM cells JOIN category_feature_levels USING (feature)
