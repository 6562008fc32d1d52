-- uses: dated_donations
SELECT donation_id, donor_id, donation_date AS anchor_date,
       that_day + count(*) OVER (by_day RANGE BETWEEN 89 PRECEDING AND 1 PRECEDING) AS donations_last_3_months,
       that_day + count(*) OVER (by_day RANGE BETWEEN 179 PRECEDING AND 1 PRECEDING) AS donations_last_6_months,
       that_day + count(*) OVER (by_day RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING) AS donations_last_12_months,
       donations_last_6_months / so_far AS recent_activity_score
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY donor_id, donation_date ORDER BY donation_id) AS that_day,
           row_number() OVER (PARTITION BY donor_id ORDER BY donation_date, donation_id) AS so_far
    FROM dated_donations
)
WINDOW by_day AS (PARTITION BY donor_id ORDER BY donation_date - DATE '1970-01-01')
