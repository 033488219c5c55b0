-- needs: latest_monday
SELECT $series, snapshot_dt, spend_3m_g, spend_365, last_purchase_dt, recency_days, score_ineligible_reason
FROM latest_monday
WHERE spend_3m_g <= 0
