-- needs: eligibility_gates, recency_cycle, trailing_momentum, weekly_activity
SELECT *
FROM eligibility_gates
JOIN recency_cycle USING ($series, snapshot_dt)
JOIN trailing_momentum USING ($series, snapshot_dt)
JOIN weekly_activity USING ($series, snapshot_dt)
WHERE snapshot_dt = DATE '2026-09-21'
