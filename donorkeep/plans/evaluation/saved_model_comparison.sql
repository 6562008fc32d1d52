WITH documents AS (
    SELECT *, regexp_extract(file_name, '(?s)^(retained_180|churn_365)_(.+)\.json$', ['target', 'model']) AS named,
           CASE WHEN json_valid(file_text) THEN file_text END AS document
    FROM metric_files
    WHERE NOT ends_with(file_name, 'leaderboard.json')
), models AS (
    SELECT folder, named.target AS target_name, named.model AS model_name,
           CASE WHEN json_type(document, '$.metrics.roc_auc') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.metrics.roc_auc')::DOUBLE END AS roc_auc,
           CASE WHEN json_type(document, '$.metrics.pr_auc') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.metrics.pr_auc')::DOUBLE END AS pr_auc,
           CASE WHEN json_type(document, '$.metrics.f1') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.metrics.f1')::DOUBLE END AS f1,
           CASE WHEN json_type(document, '$.metrics.recall') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.metrics.recall')::DOUBLE END AS recall,
           CASE WHEN json_type(document, '$.metrics.precision') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.metrics.precision')::DOUBLE END AS precision,
           CASE WHEN json_type(document, '$.metrics.accuracy') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.metrics.accuracy')::DOUBLE END AS accuracy,
           CASE WHEN json_type(document, '$.cv_metrics.roc_auc.mean') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.cv_metrics.roc_auc.mean')::DOUBLE END AS cv_roc_auc_mean,
           CASE WHEN json_type(document, '$.cv_metrics.roc_auc.std') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (document ->> '$.cv_metrics.roc_auc.std')::DOUBLE END AS cv_roc_auc_std
    FROM documents
    WHERE named.model <> '' AND json_type(document, '$.metrics') = 'OBJECT'
)
SELECT folder, target_name, model_name,
       (row_number() OVER (PARTITION BY folder, target_name ORDER BY roc_auc DESC NULLS LAST, model_name))::INT
           AS model_rank,
       * EXCLUDE (folder, target_name, model_name)
FROM models
