-- uses: dated_donations
SELECT donation_id, donor_id, donation_date AS anchor_date,
       count(*) OVER history AS total_donations,
       (gap IS NULL)::INT AS is_first_donation,
       coalesce(gap, 0)::INT AS days_since_last_donation,
       avg(gap) OVER history AS avg_gap_days,
       stddev_pop(gap) OVER history AS std_gap_days,
       (min(gap) OVER history)::DOUBLE AS min_gap_days,
       (max(gap) OVER history)::DOUBLE AS max_gap_days
FROM (
    SELECT *, donation_date - lag(donation_date) OVER (PARTITION BY donor_id ORDER BY donation_date, donation_id) AS gap
    FROM dated_donations
)
WINDOW history AS (PARTITION BY donor_id ORDER BY donation_date, donation_id ROWS UNBOUNDED PRECEDING)
