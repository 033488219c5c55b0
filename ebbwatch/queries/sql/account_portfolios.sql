-- needs: score_export, recency_cycle
SELECT $series,
       (row_number() OVER (PARTITION BY $account ORDER BY p_14 DESC, spend_365 DESC, category))::INT AS risk_rank,
       CASE WHEN row_number() OVER by_exposure <= 12 THEN (row_number() OVER by_exposure)::INT END AS exposure_rank,
       round(100 * p_14)::INT AS risk_score, risk_tier, category_action, spend_365, category_revenue_at_risk,
       recency_days, median_cycle_days
FROM score_export LEFT JOIN recency_cycle USING ($series, snapshot_dt)
WINDOW by_exposure AS (PARTITION BY $account ORDER BY category_revenue_at_risk DESC, category)
