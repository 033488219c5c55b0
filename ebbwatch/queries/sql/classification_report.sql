-- needs: score_history, category_labels
WITH ranked AS (
    SELECT snapshot_dt, label, p_14, row_number() OVER by_risk AS place, sum(label) OVER by_risk AS hits,
           ceil(count(*) OVER (PARTITION BY snapshot_dt) / 10) AS top,
           sum(1 - label) OVER (PARTITION BY snapshot_dt ORDER BY p_14)
               - sum(1 - label) OVER (PARTITION BY snapshot_dt, p_14) / 2 AS negatives_beaten
    FROM score_history JOIN category_labels USING ($series, snapshot_dt)
    WHERE label IS NOT NULL
    WINDOW by_risk AS (PARTITION BY snapshot_dt ORDER BY p_14 DESC, $series)
)
SELECT snapshot_dt, count(*) AS row_count,
       sum(label * negatives_beaten) / nullif(sum(label) * sum(1 - label), 0) AS auc,
       avg(hits / place) FILTER (label = 1) AS average_precision,
       avg(label) FILTER (place <= top) / nullif(avg(label), 0) AS lift_at_10pct, avg(label) AS positive_rate,
       avg(label) FILTER (p_14 >= 0.4) AS precision_at_40, avg((p_14 >= 0.4)::INT) FILTER (label = 1) AS recall_at_40,
       avg(label) FILTER (p_14 >= 0.2) AS precision_at_20, avg((p_14 >= 0.2)::INT) FILTER (label = 1) AS recall_at_20
FROM ranked
GROUP BY snapshot_dt
