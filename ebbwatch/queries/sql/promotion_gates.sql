-- needs: row_scores
WITH ranked AS (
    SELECT split, label, row_number() OVER by_risk AS place, sum(label) OVER by_risk AS hits,
           ceil(count(*) OVER (PARTITION BY split) / 10) AS top,
           sum(1 - label) OVER (PARTITION BY split ORDER BY p_14)
               - sum(1 - label) OVER (PARTITION BY split, p_14) / 2 AS negatives_beaten
    FROM row_scores
    WHERE split IS NOT NULL
    WINDOW by_risk AS (PARTITION BY split ORDER BY p_14 DESC, $series, snapshot_dt)
), per_split AS (
    SELECT split, sum(label * negatives_beaten) / nullif(sum(label) * sum(1 - label), 0) AS auc,
           avg(hits / place) FILTER (label = 1) AS ap,
           avg(label) FILTER (place <= top) / nullif(avg(label), 0) AS lift
    FROM ranked
    GROUP BY split
), wide AS (
    PIVOT per_split ON split IN ('train', 'valid', 'test') USING max(auc) AS auc, max(ap) AS ap, max(lift) AS lift
)
SELECT *, train_auc - valid_auc AS auc_gap, train_ap - valid_ap AS ap_gap,
       coalesce(valid_auc >= 0.7, false) AS valid_auc_gate, coalesce(valid_ap >= 0.25, false) AS valid_ap_gate,
       coalesce(test_auc >= 0.7, false) AS test_auc_gate, coalesce(test_ap >= 0.25, false) AS test_ap_gate,
       coalesce(auc_gap <= 0.2, false) AS auc_overfit_gate,
       train_auc + valid_auc + test_auc IS NOT NULL AS metrics_finite,
       valid_auc_gate AND valid_ap_gate AND test_auc_gate AND test_ap_gate AND auc_overfit_gate
           AND metrics_finite AS passed
FROM wide
