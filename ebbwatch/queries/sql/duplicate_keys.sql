SELECT $series, snapshot_dt, count(*) AS row_count, min(rowseq) AS first_rowseq, max(rowseq) AS last_rowseq
FROM score_log
GROUP BY $series, snapshot_dt
HAVING count(*) > 1
