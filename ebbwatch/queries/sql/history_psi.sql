-- needs: history_distributions
WITH floored AS (
    SELECT history, snapshot_dt, feature_name, greatest(d.proportion, 1e-6) AS now, greatest(b.proportion, 1e-6) AS was
    FROM history_distributions d JOIN drift_baseline b USING (feature_name, bin_index)
)
SELECT history, snapshot_dt, feature_name,
       if(feature_name IN ('customergroupname_current', 'mgrl1'), 'categorical', 'numeric') AS feature_type,
       sum((now - was) * ln(now / was)) AS psi,
       CASE WHEN psi >= 0.25 THEN 'ACT' WHEN psi >= 0.1 THEN 'WATCH' ELSE 'STABLE' END AS status,
       feature_name IN ('recency_days', 'median_cycle_days', 'spend_0_30_g') AS is_critical
FROM floored
GROUP BY history, snapshot_dt, feature_name
