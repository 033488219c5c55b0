-- needs: encoded_rows, tree_nodes, temporal_split
WITH wanted AS (
    SELECT row_number() OVER () AS row_id, $series, snapshot_dt, score_eligible, split, label, inputs
    FROM encoded_rows LEFT JOIN temporal_split USING ($series, snapshot_dt)
    WHERE score_eligible = 1 OR split IS NOT NULL
), trees AS (
    SELECT list(input_no + 1 ORDER BY node_no) AS input_at, list(threshold ORDER BY node_no) AS cut,
           list(yes_node + 1 ORDER BY node_no) AS below, list(no_node + 1 ORDER BY node_no) AS above,
           list(leaf_value ORDER BY node_no) AS leaf
    FROM tree_nodes WHERE in_use GROUP BY tree_no
), step_1 AS (
    SELECT row_id, inputs, trees.*, if(inputs[input_at[1]] < cut[1], below[1], above[1]) AS n FROM wanted, trees
), step_2 AS (
    SELECT * REPLACE (if(inputs[input_at[n]] < cut[n], below[n], above[n]) AS n) FROM step_1
), step_3 AS (
    SELECT * REPLACE (if(inputs[input_at[n]] < cut[n], below[n], above[n]) AS n) FROM step_2
), margins AS (
    SELECT row_id, sum(leaf[if(inputs[input_at[n]] < cut[n], below[n], above[n])]) AS total
    FROM step_3 GROUP BY row_id
)
SELECT $series, snapshot_dt, score_eligible, split, label, coalesce(total, 0)::DOUBLE AS margin,
       1 / (1 + exp(-margin)) AS p_14,
       CASE WHEN p_14 >= 0.4 THEN 'High' WHEN p_14 >= 0.2 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM wanted LEFT JOIN margins USING (row_id)
