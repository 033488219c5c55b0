-- needs: temporal_split, point_in_time_panel
WITH aged AS (
    SELECT $series, snapshot_dt, label, (max(snapshot_dt) OVER () - snapshot_dt) // 7 AS week
    FROM temporal_split SEMI JOIN point_in_time_panel USING ($series, snapshot_dt)
), shifted AS (
    SELECT *, week - 13 * (3 - fold_no) AS fold_week FROM (SELECT *, unnest([1, 2, 3]) AS fold_no FROM aged)
)
SELECT $series, snapshot_dt, fold_no, label,
       CASE WHEN fold_week BETWEEN 0 AND 12 THEN 'test' WHEN fold_week BETWEEN 40 AND 52 THEN 'valid'
            WHEN fold_week >= 80 THEN 'train' END AS split
FROM shifted
WHERE split IS NOT NULL
