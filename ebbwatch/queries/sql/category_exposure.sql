-- needs: score_export
WITH totals AS (
    SELECT grouping(category) = 1 AS is_total, category, count(*) AS scored_rows,
           count(*) FILTER (risk_tier = 'High') AS high_risk, 100 * avg(p_14) AS average_risk_score,
           coalesce(sum(spend_365), 0) AS annual_spend, coalesce(sum(category_revenue_at_risk), 0) AS revenue_at_risk
    FROM score_export
    GROUP BY ROLLUP (category)
)
SELECT * REPLACE (coalesce(category, '') AS category),
       CASE WHEN NOT is_total THEN
           (row_number() OVER (PARTITION BY is_total ORDER BY revenue_at_risk DESC, category))::INT
       END AS exposure_rank,
       coalesce(exposure_rank <= 15, false) AS in_top_15
FROM totals
