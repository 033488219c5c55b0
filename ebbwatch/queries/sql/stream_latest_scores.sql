-- needs: score_history
SELECT $series, snapshot_dt, p_14,
       CASE WHEN p_14 >= 0.4 THEN 'High' WHEN p_14 >= 0.2 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       scoring_run_id, lag(snapshot_dt) OVER mondays AS previous_dt, lag(p_14) OVER mondays AS previous_p_14,
       100 * p_14 - 100 * lag(p_14) OVER mondays AS risk_change
FROM score_history
WINDOW mondays AS (PARTITION BY $series ORDER BY snapshot_dt)
QUALIFY lead(snapshot_dt) OVER mondays IS NULL
