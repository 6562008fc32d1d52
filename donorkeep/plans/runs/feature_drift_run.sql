-- uses: watched_cells, observation_dataset
WITH cells AS MATERIALIZED (
    SELECT date_trunc('month', anchor_date)::DATE AS anchor_month, retained_180 IS NOT NULL AS labelled, feature, cell,
           CASE WHEN feature NOT IN ('gender', 'blood_group', 'age_group', 'donation_frequency_label')
                THEN try_cast(cell AS DOUBLE) END AS x
    FROM watched_cells JOIN observation_dataset USING (donation_id)
), deciles AS (
    SELECT feature, quantile_cont(x, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS edges
    FROM cells WHERE labelled GROUP BY feature
), binned AS MATERIALIZED (
    SELECT *, if(x IS NULL, cell, len(list_filter(coalesce(edges, []), lambda edge: x - edge > 1e-9))::VARCHAR) AS bin
    FROM cells JOIN deciles USING (feature)
), months AS (
    SELECT anchor_month, feature, count(*) AS observations, avg((cell IS NULL)::INT) AS null_rate
    FROM binned GROUP BY ALL
), bins AS (
    SELECT feature, bin, greatest(sum(labelled::INT) / sum(sum(labelled::INT)) OVER (PARTITION BY feature), 1e-4) AS b
    FROM binned GROUP BY feature, bin
), found AS (
    SELECT anchor_month, feature, bin, count(*) AS n FROM binned GROUP BY ALL
)
SELECT anchor_month, feature, observations, null_rate, sum((a - b) * ln(a / b)) AS stability_index
FROM (
    SELECT m.*, b, greatest(coalesce(n, 0) / observations, 1e-4) AS a
    FROM months m
    JOIN bins ON bins.feature = m.feature
    LEFT JOIN found f ON f.anchor_month = m.anchor_month AND f.feature = m.feature
                     AND f.bin IS NOT DISTINCT FROM bins.bin
)
GROUP BY ALL
