-- needs: leaf_conditions
WITH margins AS (
    SELECT $series, sum(leaf_value) AS margin
    FROM (SELECT $series, tree_no, leaf_no, leaf_value, min(met) AS reached FROM leaf_conditions GROUP BY ALL)
    WHERE reached = 1
    GROUP BY ALL
)
SELECT $series, DATE '2026-09-21' AS snapshot_dt, margin, 1 / (1 + exp(-margin)) AS p_14,
       CASE WHEN p_14 >= 0.4 THEN 'High' WHEN p_14 >= 0.2 THEN 'Medium' ELSE 'Low' END AS risk_tier
FROM margins
