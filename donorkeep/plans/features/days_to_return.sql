-- uses: dated_donations
SELECT a.donation_id, a.donor_id, a.donation_date AS anchor_date,
       later.donation_date - a.donation_date AS days_to_return,
       (SELECT max(donation_date) FROM dated_donations) - a.donation_date AS days_to_horizon
FROM dated_donations a
ASOF LEFT JOIN dated_donations later ON a.donor_id = later.donor_id AND a.donation_date < later.donation_date
