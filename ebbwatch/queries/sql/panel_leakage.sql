-- needs: category_panel, point_in_time_panel
WITH compared AS (
    SELECT snapshot_dt, k.fallback_cycle_days IS NOT NULL AS was_known,
           was_known AND p.customergroupname_current IS DISTINCT FROM k.customergroupname_current AS other_group,
           was_known AND p.creditmax_current IS DISTINCT FROM k.creditmax_current AS other_credit,
           was_known AND abs(p.median_cycle_days - k.median_cycle_days) > 1e-9 AS other_cycle,
           was_known AND abs(p.ratio_recency_to_cycle - k.ratio_recency_to_cycle) > 1e-9 AS other_ratio,
           was_known AND abs(p.log_ratio - k.log_ratio) > 1e-9 AS other_log
    FROM category_panel p LEFT JOIN point_in_time_panel k USING ($series, snapshot_dt)
)
SELECT snapshot_dt, count(*) AS panel_rows, count(*) FILTER (NOT was_known) AS unknown_rows,
       count(*) FILTER (other_group OR other_credit OR other_cycle OR other_ratio OR other_log) AS restated_rows,
       count(*) FILTER (other_group) AS customergroupname_current_rows,
       count(*) FILTER (other_credit) AS creditmax_current_rows,
       count(*) FILTER (other_cycle) AS median_cycle_days_rows,
       count(*) FILTER (other_ratio) AS ratio_recency_to_cycle_rows,
       count(*) FILTER (other_log) AS log_ratio_rows,
       (unknown_rows + restated_rows) / panel_rows AS leaked_share
FROM compared
GROUP BY snapshot_dt
