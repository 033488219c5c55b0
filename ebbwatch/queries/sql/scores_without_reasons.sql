-- needs: score_history, latest_monday
SELECT $series, snapshot_dt, p_14, scoring_run_id
FROM score_history
ANTI JOIN (SELECT $series FROM latest_monday WHERE score_eligible = 1) USING ($series)
WHERE snapshot_dt = (SELECT max(snapshot_dt) FROM score_history)
