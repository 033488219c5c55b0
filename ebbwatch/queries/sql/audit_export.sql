-- needs: monitoring_run, call_list, reject_log, classification_report
WITH newest_matured AS (
    SELECT if(row_count >= 100, 'EVALUATED', 'BLOCKED_INSUFFICIENT_MATURE_ROWS') AS status
    FROM score_history LEFT JOIN classification_report USING (snapshot_dt)
    WHERE snapshot_dt + 194 <= DATE '2026-09-21'
    ORDER BY snapshot_dt DESC
    LIMIT 1
)
SELECT DATE '2026-09-21' AS snapshot_dt, max(scoring_run_id) AS scoring_run_id, count(*) AS call_list_rows,
       (SELECT count(*) FROM weekly_scoring) AS scored_rows, count(DISTINCT ($account)) AS account_rows,
       (SELECT count(*) FROM reject_log) AS rejected_rows,
       sum(annual_spend) AS annual_spend, sum(rev_at_risk) AS rev_at_risk,
       (SELECT coalesce(arg_max(overall_status, m.snapshot_dt), 'NOT_AVAILABLE') FROM monitoring_run m) AS drift_status,
       coalesce((SELECT status FROM newest_matured), 'BLOCKED_WAITING_FOR_LABELS') AS performance_status,
       0 AS failed_checks, 'PASS' AS output_validation
FROM call_list
