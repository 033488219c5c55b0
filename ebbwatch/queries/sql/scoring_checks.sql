-- needs: score_history, eligibility_gates
WITH compared AS (
    SELECT snapshot_dt, count(p_14) AS scored, count(score_eligible) AS panel_rows,
           count(*) FILTER (score_eligible = 1) AS eligible, count(*) FILTER (score_eligible = 0) AS rejected,
           count(*) FILTER (score_eligible = 1 AND p_14 IS NULL) AS eligible_not_scored,
           count(p_14) FILTER (coalesce(score_eligible, 0) = 0) AS scored_not_eligible
    FROM score_history FULL JOIN eligibility_gates USING ($series, snapshot_dt)
    GROUP BY snapshot_dt
)
SELECT snapshot_dt, logged_rows, logged_rows - valid_rows AS invalid_rows, valid_rows - scored AS replaced_rows,
       compared.* EXCLUDE (snapshot_dt),
       logged_rows = valid_rows AND eligible_not_scored = 0 AND scored_not_eligible = 0 AS passed
FROM compared
JOIN (SELECT snapshot_dt, count(*) AS logged_rows FROM score_log GROUP BY 1) USING (snapshot_dt)
JOIN (SELECT snapshot_dt, count(*) AS valid_rows FROM valid_scores GROUP BY 1) USING (snapshot_dt)
