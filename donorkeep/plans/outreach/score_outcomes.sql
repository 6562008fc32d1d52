-- uses: daily_risk_tiers, dated_donations
SELECT *, EXISTS (SELECT 1 FROM dated_donations
                  WHERE donor_id = s.donor_id AND donation_date - s.scored_on BETWEEN 1 AND 180) AS returned
FROM daily_risk_tiers s
WHERE retention_probability IS NOT NULL
  AND donor_id IN (SELECT donor_id FROM donor_master)
  AND scored_on + 180 <= (SELECT max(donation_date) FROM dated_donations)
