-- uses: camp_visits, latest_donor_snapshot, donor_action_plan
SELECT donor_id, camp_id, coalesce(visits, 0) AS camp_visits, last_visit_date, retention_probability, risk_category,
       row_number() OVER (PARTITION BY camp_id ORDER BY retention_probability NULLS LAST, donor_id) AS list_rank
FROM latest_donor_snapshot
JOIN donor_action_plan USING (donor_id)
LEFT JOIN (
    SELECT donor_id, camp_id, count(*) AS visits, max(donation_date) AS last_visit_date
    FROM camp_visits
    GROUP BY donor_id, camp_id
    QUALIFY row_number() OVER (PARTITION BY donor_id ORDER BY visits DESC, last_visit_date DESC, camp_id) = 1
) USING (donor_id)
WHERE camp_ratio >= 0.6e0
