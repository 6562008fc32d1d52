-- uses: retention_churn_labels
SELECT unnest(['retained_180', 'churn_365']) AS target_name, count(*) AS observations,
       unnest([count(retained_180), count(churn_365)]) AS labelled_rows,
       unnest([avg(retained_180), avg(churn_365)]) AS rate
FROM retention_churn_labels
