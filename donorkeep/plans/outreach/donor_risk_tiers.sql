-- uses: daily_risk_tiers
SELECT * FROM daily_risk_tiers QUALIFY scored_on = max(scored_on) OVER (PARTITION BY donor_id)
