-- uses: cohort_retention
SELECT cohort_month,
       max(retention_rate) FILTER (place = 0) AS rate_0,
       max(retention_rate) FILTER (place = 1) AS rate_1,
       max(retention_rate) FILTER (place = 2) AS rate_2,
       max(retention_rate) FILTER (place = 3) AS rate_3,
       max(retention_rate) FILTER (place = 4) AS rate_4,
       max(retention_rate) FILTER (place = 5) AS rate_5,
       max(retention_rate) FILTER (place = 6) AS rate_6,
       max(retention_rate) FILTER (place = 7) AS rate_7,
       max(retention_rate) FILTER (place = 8) AS rate_8,
       max(retention_rate) FILTER (place = 9) AS rate_9,
       max(retention_rate) FILTER (place = 10) AS rate_10,
       max(retention_rate) FILTER (place = 11) AS rate_11
FROM (
    SELECT *,
           (SELECT count(DISTINCT period_number) FROM cohort_retention WHERE period_number < c.period_number) AS place
    FROM cohort_retention c
)
GROUP BY cohort_month
ORDER BY cohort_month
LIMIT 18
