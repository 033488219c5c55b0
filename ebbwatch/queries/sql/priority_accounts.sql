-- needs: account_risk, action_grid
SELECT (row_number() OVER (ORDER BY risk_score DESC, revenue_at_risk DESC, $account))::INT AS priority_rank,
       $account, risk_score, risk_tier, value_band, action, spend_365_all, revenue_at_risk, category_count
FROM account_risk JOIN action_grid ON band = value_band AND tier = risk_tier
QUALIFY priority_rank <= 25
