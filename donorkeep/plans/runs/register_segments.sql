-- uses: register_entries
WITH totals AS (
    SELECT donor_id, ((SELECT max(donation_date) FROM register_entries) - max(donation_date))::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(units_collected), 0) AS units_donated
    FROM register_entries
    WHERE donor_id IS NOT NULL AND donation_date IS NOT NULL
    GROUP BY donor_id
)
SELECT *,
       (1 + len(list_filter(quantile_cont(recency_days, [0.25, 0.5, 0.75]) OVER (), lambda q: q < recency_days)))::INT
           AS recency_days_score,
       (1 + len(list_filter(quantile_cont(frequency, [0.25, 0.5, 0.75]) OVER (), lambda q: q < frequency)))::INT
           AS frequency_score,
       CASE WHEN recency_days_score >= 3 AND frequency_score >= 3 THEN 'Loyal Donors'
            WHEN recency_days_score >= 3 THEN 'Active Donors'
            WHEN recency_days_score = 2 THEN 'At-Risk Donors'
            ELSE 'Lost Donors' END AS segment
FROM totals
