-- needs: score_export
SELECT (row_number() OVER (PARTITION BY category ORDER BY p_14 DESC, spend_365 DESC, $account))::INT AS category_rank,
       $series, customer_group, round(100 * p_14)::INT AS risk_score, risk_tier, category_action, spend_365,
       category_revenue_at_risk
FROM score_export LEFT JOIN location_attrs USING (customer, zipcode)
QUALIFY category_rank <= 100
