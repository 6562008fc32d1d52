-- uses: observation_dataset
SELECT attribute, group_value, count(*) AS observations, count(DISTINCT donor_id) AS donors,
       avg(retained_180) AS retention_rate, avg(churn_365) AS churn_rate
FROM (
    SELECT *, if(is_first_donation = 1, 'yes', 'no') AS first_donation,
           if(camp_ratio >= 0.6e0, 'yes', 'no') AS camp_oriented
    FROM observation_dataset
) UNPIVOT INCLUDE NULLS (group_value FOR attribute IN (gender, age_group, blood_group, first_donation, camp_oriented))
GROUP BY attribute, group_value
