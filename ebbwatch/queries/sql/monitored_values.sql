-- needs: category_panel, category_labels, temporal_split, histories
-- One row per history, panel row and monitored feature, marked as part of the baseline, as scored, or both.
WITH panel AS (
    SELECT *, history = 'logged' AND label IS NOT NULL
              AND snapshot_dt < (SELECT min(snapshot_dt) FROM temporal_split WHERE split = 'valid') AS trained_on
    FROM category_panel
    CROSS JOIN (VALUES ('logged'), ('with_this_week')) kinds(history)
    JOIN (SELECT $series, snapshot_dt, label FROM category_labels) USING ($series, snapshot_dt)
    LEFT JOIN (SELECT $series, snapshot_dt, split FROM temporal_split) USING ($series, snapshot_dt)
    LEFT JOIN histories USING (history, $series, snapshot_dt)
    WHERE label IS NOT NULL OR p_14 IS NOT NULL
)
SELECT history, snapshot_dt, trained_on AS in_baseline, p_14 IS NOT NULL AS scored,
       unnest(['recency_days', 'median_cycle_days', 'ratio_recency_to_cycle', 'n_gaps_running',
               'active_months_12_g', 'freq_0_30_g', 'spend_0_30_g', 'spend_logratio_3m_g', 'freq_logratio_3m_g',
               'net_price_per_unit_ratio_3m_g', 'order_to_invoice_days_3m_g', 'recency_days_all',
               'active_months_12_all', 'spend_logratio_3m_all']) AS feature_name,
       round(unnest([recency_days, median_cycle_days, ratio_recency_to_cycle, n_gaps_running,
                     active_months_12_g, freq_0_30_g, spend_0_30_g, spend_logratio_3m_g, freq_logratio_3m_g,
                     net_price_per_unit_ratio_3m_g, order_to_invoice_days_3m_g, recency_days_all,
                     active_months_12_all, spend_logratio_3m_all]), 9) + 0 AS number,
       NULL::VARCHAR AS level
FROM panel
UNION ALL
SELECT history, snapshot_dt, history = 'logged' AND split = 'test', true, '__SCORE_P14__', round(p_14, 9), NULL
FROM panel WHERE p_14 IS NOT NULL
UNION ALL
SELECT history, snapshot_dt, trained_on, p_14 IS NOT NULL,
       unnest(['customergroupname_current', 'mgrl1']), NULL, unnest([customergroupname_current, mgrl1])
FROM panel
