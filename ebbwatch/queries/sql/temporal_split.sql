-- needs: category_labels
WITH assigned AS (
    SELECT $series, snapshot_dt, label,
           CASE WHEN snapshot_dt >= max(snapshot_dt) OVER () - 89 THEN 'test'
                WHEN snapshot_dt >= max(snapshot_dt) OVER () - 179 THEN 'valid'
                ELSE 'train' END AS split
    FROM category_labels
    WHERE train_eligible = 1 AND label IS NOT NULL AND snapshot_dt >= DATE '2024-01-01'
)
SELECT *, min(snapshot_dt) OVER (PARTITION BY split) AS split_first_dt,
       max(snapshot_dt) OVER (PARTITION BY split) AS split_last_dt
FROM assigned
