-- uses: dated_donations
WITH calendar AS (
    SELECT unnest(generate_series(min(donation_date), max(donation_date), INTERVAL 1 DAY))::DATE AS quarter_end
    FROM dated_donations
), totals AS (
    SELECT quarter_end, donor_id, quarter_end - max(donation_date) AS recency_days, count(*) AS frequency
    FROM calendar JOIN dated_donations ON donation_date <= quarter_end
    WHERE quarter(quarter_end) <> quarter(quarter_end + 1)
    GROUP BY quarter_end, donor_id
)
SELECT quarter_end, donor_id,
       (4 - len(list_filter(quantile_cont(recency_days, [0.25, 0.5, 0.75]) OVER w, lambda q: q < recency_days)))::INT
           AS recency_days_score,
       (1 + len(list_filter(quantile_cont(frequency, [0.25, 0.5, 0.75]) OVER w, lambda q: q < frequency)))::INT
           AS frequency_score,
       CASE WHEN recency_days_score >= 3 AND frequency_score >= 3 THEN 'Loyal Donors'
            WHEN recency_days_score >= 3 THEN 'Active Donors'
            WHEN recency_days_score = 2 THEN 'At-Risk Donors'
            ELSE 'Lost Donors' END AS segment
FROM totals
WINDOW w AS (PARTITION BY quarter_end)
