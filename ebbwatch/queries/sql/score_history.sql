-- needs: valid_scores
SELECT $series, snapshot_dt, p_14, scoring_run_id, rowseq
FROM valid_scores
QUALIFY rowseq = max(rowseq) OVER (PARTITION BY $series, snapshot_dt)
