-- needs: account_risk, action_grid, peak_months, top_categories
SELECT $account, risk_score, risk_tier, value_band, action, spend_365_all, revenue_at_risk, category_count,
       customer_ids, customer_group, creditmax, salesrep, servicingbranch,
       recent_peak_1, recent_peak_2, recent_peak_3, top_3_categories, top_80pct_categories
FROM account_risk
JOIN action_grid ON band = value_band AND tier = risk_tier
LEFT JOIN location_attrs USING (customer, zipcode)
LEFT JOIN peak_months USING (customer, zipcode)
LEFT JOIN top_categories USING (customer, zipcode)
