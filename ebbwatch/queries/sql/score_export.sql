-- needs: account_risk, action_grid
SELECT $series, s.snapshot_dt, p_14, own.tier AS risk_tier, own.action AS category_action,
       spend::DOUBLE AS spend_365, spend_365_all, weighted_risk, risk_score AS customer_risk_score,
       whole.action AS customer_action, revenue_at_risk, scoring_run_id,
       spend::DOUBLE * p_14 AS category_revenue_at_risk, coalesce(customer_ids, '') AS customer_ids,
       coalesce(servicingbranch, '') AS servicingbranch, coalesce(salesrep, '') AS salesrep
FROM priced_scores s
JOIN account_risk a USING ($account)
LEFT JOIN location_attrs USING (customer, zipcode)
JOIN action_grid whole ON whole.band = value_band AND whole.tier = a.risk_tier
JOIN action_grid own ON own.band = value_band
 AND own.tier = CASE WHEN p_14 >= 0.4 THEN 'High' WHEN p_14 >= 0.2 THEN 'Medium' ELSE 'Low' END
