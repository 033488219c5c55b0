-- needs: score_export
SELECT row_number() OVER (ORDER BY p_14 DESC, spend_365 DESC, $series) AS list_rank, $series, s.customer_ids,
       customer_group, s.servicingbranch, s.salesrep, round(100 * p_14)::INT AS risk_score, risk_tier,
       category_action, spend_365, category_revenue_at_risk, customer_risk_score, customer_action
FROM score_export s JOIN location_attrs USING (customer, zipcode)
WHERE customer_group IN ('OEM', 'Stocking Dealer') AND risk_tier IN ('High', 'Medium')
