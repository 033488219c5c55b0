-- needs: score_history, model_scores
-- The scoring history as it is logged, and again with this week's scores upserted.
SELECT 'logged' AS history, $series, snapshot_dt, p_14 FROM score_history
UNION ALL
SELECT 'with_this_week', $series, snapshot_dt, coalesce(m.p_14, h.p_14)
FROM score_history h FULL JOIN model_scores m USING ($series, snapshot_dt)
