-- uses: camp_visits, observation_dataset
SELECT camp_id, count(*) AS visits, count(DISTINCT donor_id) AS donors,
       count(*) FILTER (is_first_donation = 1) AS first_donations,
       avg(retained_180) AS mean_retained_180, avg(churn_365) AS mean_churn_365
FROM camp_visits JOIN observation_dataset USING (donor_id, donation_id)
GROUP BY camp_id
