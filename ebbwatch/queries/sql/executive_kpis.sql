-- needs: score_export
SELECT max(snapshot_dt) AS snapshot_dt, count(*) AS scored_categories, count(DISTINCT ($account)) AS accounts,
       coalesce(sum(spend_365), 0) AS annual_spend, coalesce(sum(category_revenue_at_risk), 0) AS revenue_at_risk,
       count(*) FILTER (risk_tier = 'High') AS high_risk,
       count(*) FILTER (category_action = 'Urgent Save') AS urgent_save
FROM score_export
