-- needs: score_history, score_backfill, category_labels
SELECT $series, snapshot_dt, label, b.p_14 AS deployed, h.p_14 AS retired
FROM score_history h
JOIN score_backfill b USING ($series, snapshot_dt)
JOIN category_labels USING ($series, snapshot_dt)
WHERE label IS NOT NULL
