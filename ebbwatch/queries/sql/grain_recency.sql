-- needs: grain_weeks, grain_gaps
WITH states AS (
    SELECT $series, purchase_dt AS last_purchase_dt, n_gaps_running, median_gap FROM grain_gaps
), fallbacks AS (
    SELECT category, coalesce(median(gap_days), 30) AS fallback FROM grain_gaps WHERE category <> '' GROUP BY 1
)
SELECT $series, snapshot_dt, (snapshot_dt - last_purchase_dt)::INT AS recency_days, n_gaps_running,
       median_gap AS observed_cycle_days, coalesce(median_gap, fallback) AS median_cycle_days,
       recency_days / median_cycle_days AS ratio_recency_to_cycle,
       if(ratio_recency_to_cycle > 3, 3, ratio_recency_to_cycle) AS ratio_capped,
       ln(1 + ratio_capped) AS log_ratio
FROM grain_weeks
LEFT JOIN states USING ($series, last_purchase_dt)
LEFT JOIN fallbacks USING (category)
