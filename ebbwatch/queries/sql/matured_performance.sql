-- needs: classification_report
WITH RECURSIVE runs(run_no, as_of_dt) AS (
    VALUES (1, DATE '2026-06-01'), (2, DATE '2026-06-22'), (3, DATE '2026-09-14'),
           (4, DATE '2026-09-21'), (5, DATE '2026-09-21')
), mondays AS (
    SELECT snapshot_dt, coalesce(row_count, 0) AS n
    FROM (SELECT DISTINCT snapshot_dt FROM score_history) LEFT JOIN classification_report USING (snapshot_dt)
), picks(run_no, pick, done) AS (
    SELECT 0, NULL::STRUCT(snapshot_dt DATE, n BIGINT), []::DATE[]
    UNION ALL
    SELECT run_no, pick, if(pick.n >= 100, list_append(done, pick.snapshot_dt), done)
    FROM (
        SELECT r.run_no, done,
               (SELECT max(m) FROM mondays m
                WHERE snapshot_dt + 194 <= as_of_dt AND NOT list_contains(done, snapshot_dt)) AS pick
        FROM picks p JOIN runs r ON r.run_no = p.run_no + 1
    )
)
SELECT run_no, as_of_dt,
       CASE WHEN pick.n IS NULL THEN 'BLOCKED_WAITING_FOR_LABELS'
            WHEN pick.n < 100 THEN 'BLOCKED_INSUFFICIENT_MATURE_ROWS' ELSE 'EVALUATED' END AS status,
       pick.snapshot_dt AS snapshot_dt, pick.n AS row_count, c.* EXCLUDE (snapshot_dt, row_count)
FROM runs
JOIN picks USING (run_no)
LEFT JOIN classification_report c ON c.snapshot_dt = pick.snapshot_dt AND c.row_count >= 100
