WITH boards AS (
    SELECT folder, replace(file_name, '_leaderboard.json', '') AS target_name,
           json_extract(CASE WHEN json_valid(file_text) THEN file_text END, '$[*]') AS list
    FROM metric_files
    WHERE file_name IN ('retained_180_leaderboard.json', 'churn_365_leaderboard.json')
), entries AS (
    SELECT folder, target_name, place, entry ->> 'model' AS model_name,
           CASE WHEN json_type(entry, '$.roc_auc') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (entry ->> '$.roc_auc')::DOUBLE END AS roc_auc,
           CASE WHEN json_type(entry, '$.f1') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (entry ->> '$.f1')::DOUBLE END AS f1,
           CASE WHEN json_type(entry, '$.recall') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (entry ->> '$.recall')::DOUBLE END AS recall,
           entry ->> 'model_path' AS model_path
    FROM (
        SELECT folder, target_name, unnest(list) AS entry, generate_subscripts(list, 1) AS place
        FROM boards
        WHERE len(list_filter(list, lambda item: json_type(item) = 'OBJECT')) = len(list)
    )
)
SELECT * EXCLUDE (place), count(*) OVER (PARTITION BY folder, target_name) AS candidates
FROM entries
WHERE roc_auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY folder, target_name ORDER BY roc_auc DESC, place) = 1
