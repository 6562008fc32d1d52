-- uses: dated_donations
SELECT donation_id, donor_id, donation_date AS anchor_date,
       count(*) FILTER (collection_source = 'Camp') OVER history AS camp_donation_count,
       count(*) FILTER (collection_source = 'Walk-in') OVER history AS walkin_donation_count,
       camp_donation_count / count(*) OVER history AS camp_ratio,
       walkin_donation_count / count(*) OVER history AS walkin_ratio,
       coalesce(sum(units_collected) OVER history, 0) AS total_units_donated,
       avg(units_collected) OVER history AS average_units_per_donation,
       avg((donation_type IS NOT DISTINCT FROM 'Whole Blood')::INT) OVER history AS donation_type_whole_blood_share
FROM dated_donations
WINDOW history AS (PARTITION BY donor_id ORDER BY donation_date, donation_id ROWS UNBOUNDED PRECEDING)
