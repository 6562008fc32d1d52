-- uses: donor_risk_tiers, rfm_segments
SELECT donor_risk_tiers.*, segment FROM donor_risk_tiers LEFT JOIN rfm_segments USING (donor_id)
