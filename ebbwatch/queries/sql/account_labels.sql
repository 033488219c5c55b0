-- needs: grain_gates, grain_outcomes
SELECT $account, snapshot_dt, train_eligible, train_ineligible_reason, score_eligible, score_ineligible_reason,
       future_days AS account_future_days,
       CASE WHEN train_eligible = 1 THEN (future_days = 0)::INT END AS label
FROM grain_gates JOIN grain_outcomes USING ($series, snapshot_dt)
WHERE category = ''
