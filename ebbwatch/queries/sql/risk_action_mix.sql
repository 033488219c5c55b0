-- needs: score_export
SELECT 'risk_tier' AS dimension, risk_tier AS member, count(*) AS row_count,
       (row_number() OVER (ORDER BY min(p_14) DESC))::INT AS sort_order
FROM score_export
GROUP BY risk_tier
UNION ALL
SELECT 'action', category_action, count(*), (row_number() OVER (ORDER BY count(*) DESC, category_action))::INT
FROM score_export
GROUP BY category_action
