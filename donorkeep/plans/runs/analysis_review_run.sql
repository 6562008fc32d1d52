-- uses: clean_donors, aligned_donations, label_rates, segment_summary, best_saved_models
SELECT 'donors' AS item, 'rows' AS measure, count(*)::DOUBLE AS amount FROM clean_donors
UNION ALL SELECT 'donations', 'rows', count(*) FROM aligned_donations
UNION ALL SELECT 'observations', 'rows', count(donation_date) FROM aligned_donations
UNION ALL SELECT target_name, 'rate', rate FROM label_rates
UNION ALL
SELECT target_name, 'best_roc_auc', arg_max(roc_auc, folder)
FROM label_rates LEFT JOIN best_saved_models USING (target_name)
GROUP BY target_name
UNION ALL
SELECT segment, unnest(['donors', 'avg_recency_days', 'avg_frequency', 'avg_units_donated']),
       unnest([donors, avg_recency_days, avg_frequency, avg_units_donated])
FROM segment_summary
