-- uses: register_entries
SELECT entered_at::DATE AS entry_date, count(*) AS entries,
       count(*) - count(donation_date) AS undated_entries,
       count(*) - count(units_collected) AS unitless_entries,
       count(*) - count(*) FILTER (donor_id IN (SELECT donor_id FROM donor_master)) AS unknown_donor_entries,
       count(*) FILTER (entered_at::DATE > donation_date) AS late_entries,
       max(entered_at::DATE - donation_date)::INT AS max_delay_days
FROM register_entries
WHERE entered_at IS NOT NULL
GROUP BY entry_date
