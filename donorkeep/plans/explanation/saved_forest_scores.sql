-- uses: latest_donor_snapshot
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM latest_donor_snapshot)
    UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE donor_id)))
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, target_name, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
    FROM saved_trees
), visits AS (
    SELECT donor_id, unnest((SELECT list(tree_id) FROM saved_trees)) AS tree_id, 0 AS node_no
    FROM latest_donor_snapshot
    UNION ALL
    SELECT donor_id, tree_id,
           if(CASE WHEN cell IS NULL THEN null_left
                   WHEN category IS NOT NULL THEN cell <> category
                   ELSE try_cast(cell AS DOUBLE) <= threshold END, left_node, right_node)
    FROM visits JOIN tree_nodes USING (tree_id, node_no) JOIN cells USING (donor_id, feature)
)
SELECT donor_id, donation_id,
       avg(probability) FILTER (target_name = 'retained_180') AS retention_probability,
       (retention_probability > 0.5)::INT AS retention_prediction,
       avg(probability) FILTER (target_name = 'churn_365') AS churn_probability,
       (churn_probability > 0.5)::INT AS churn_prediction
FROM visits JOIN tree_nodes USING (tree_id, node_no) JOIN latest_donor_snapshot USING (donor_id)
WHERE feature IS NULL
GROUP BY donor_id, donation_id
