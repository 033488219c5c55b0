-- needs: score_history
WITH mondays AS (
    SELECT min(snapshot_dt) AS previous_dt, max(snapshot_dt) AS current_dt
    FROM (SELECT DISTINCT snapshot_dt FROM score_history ORDER BY 1 DESC LIMIT 2)
), earlier AS (
    SELECT $series, p_14 AS was FROM score_history, mondays WHERE snapshot_dt = previous_dt
), later AS (
    SELECT $series, p_14 AS now FROM score_history, mondays WHERE snapshot_dt = current_dt
)
SELECT $series, previous_dt, current_dt, 100 * was AS previous_risk, 100 * now AS current_risk,
       100 * (now - was) AS risk_change,
       CASE WHEN was IS NULL THEN 'NEW' WHEN now IS NULL THEN 'DROPPED'
            WHEN abs(now - was) <= 1e-12 THEN 'NO CHANGE' WHEN now > was THEN 'INCREASED'
            ELSE 'DECREASED' END AS movement
FROM earlier FULL JOIN later USING ($series), mondays
WHERE previous_dt < current_dt
