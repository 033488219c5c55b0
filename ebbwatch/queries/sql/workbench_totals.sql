-- needs: workbench
SELECT count(*) AS row_count, count(DISTINCT customer) AS customers,
       count(*) FILTER (risk_tier = 'High') AS high_risk, coalesce(sum(spend_365), 0) AS annual_spend,
       coalesce(sum(category_revenue_at_risk), 0) AS revenue_at_risk
FROM workbench
