-- uses: model_matrix
SELECT * FROM (
    SELECT target_name,
           COLUMNS(* EXCLUDE (target_name, donation_id, label, gender, blood_group, age_group,
                              donation_frequency_label))::DOUBLE
    FROM model_matrix
) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE target_name)))
