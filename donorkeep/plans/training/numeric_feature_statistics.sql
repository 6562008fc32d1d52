-- uses: numeric_feature_values
SELECT feature, count(*) - count(x) AS null_count, fill_value, avg(filled) AS mean_value,
       CASE WHEN min(filled) = max(filled) THEN 1 ELSE stddev_pop(filled) END AS scale_value
FROM (
    SELECT feature, x, median(x) OVER (PARTITION BY feature) AS fill_value, coalesce(x, fill_value) AS filled
    FROM numeric_feature_values
    WHERE target_name = 'retained_180'
)
WHERE fill_value IS NOT NULL
GROUP BY feature, fill_value
