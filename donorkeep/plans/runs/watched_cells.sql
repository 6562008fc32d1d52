-- uses: observation_dataset
-- Every observation's model features as text, and as one more the stored return forest's score.
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT * FROM (
        SELECT COLUMNS(* EXCLUDE (donor_id, anchor_date, donor_status_label, retained_180, churn_365))::VARCHAR
        FROM observation_dataset
    ) UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE donation_id)))
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, recursive := true)
    FROM saved_trees WHERE target_name = 'retained_180'
), visits AS (
    SELECT donation_id, unnest((SELECT list(DISTINCT tree_id) FROM tree_nodes)) AS tree_id, 0 AS node_no
    FROM observation_dataset
    UNION ALL
    SELECT donation_id, tree_id,
           if(CASE WHEN cell IS NULL THEN null_left
                   WHEN category IS NOT NULL THEN cell <> category
                   ELSE try_cast(cell AS DOUBLE) <= threshold END, left_node, right_node)
    FROM visits JOIN tree_nodes USING (tree_id, node_no) JOIN cells USING (donation_id, feature)
)
SELECT donation_id, feature, cell FROM cells
UNION ALL
SELECT donation_id, 'retention_probability', avg(probability)::VARCHAR
FROM visits JOIN tree_nodes USING (tree_id, node_no)
WHERE feature IS NULL
GROUP BY donation_id
