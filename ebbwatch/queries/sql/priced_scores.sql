-- needs: score_history, certified_load
WITH latest AS (
    SELECT * FROM score_history QUALIFY snapshot_dt = max(snapshot_dt) OVER ()
)
SELECT s.customer, s.business_unit, s.category, s.zipcode, snapshot_dt, p_14, scoring_run_id,
       coalesce(sum(amount) FILTER (l.category = s.category), 0) AS spend, coalesce(sum(amount), 0) AS account_spend
FROM latest s
LEFT JOIN certified_load l
       ON l.customer = s.customer AND l.business_unit = s.business_unit AND l.zipcode = s.zipcode
      AND l.purchase_dt BETWEEN snapshot_dt - 370 AND snapshot_dt
GROUP BY ALL
