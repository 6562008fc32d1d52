-- uses: model_matrix
SELECT feature, category,
       (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INT AS category_no,
       'cat__' || feature || '_' || category AS encoded_name,
       count(*) AS row_count,
       row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1 AS is_fill
FROM model_matrix UNPIVOT (category FOR feature IN (gender, blood_group, age_group, donation_frequency_label))
WHERE target_name = 'retained_180'
GROUP BY feature, category
