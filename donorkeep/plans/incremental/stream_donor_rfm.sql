-- uses: dated_donations
SELECT donor_id, min(donation_date) AS first_donation_date, max(donation_date) AS last_donation_date,
       count(*) AS frequency, coalesce(sum(units_collected), 0) AS units_donated,
       (max(max(donation_date)) OVER () - max(donation_date))::INT AS recency_days
FROM dated_donations
GROUP BY donor_id
