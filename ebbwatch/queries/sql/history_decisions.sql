-- needs: history_psi
WITH critical AS (
    SELECT *, status = 'ACT' AS acting,
           acting AND lag(status) OVER (PARTITION BY history, feature_name ORDER BY snapshot_dt) = 'ACT' AS confirmed,
           list_position(['recency_days', 'median_cycle_days', 'spend_0_30_g'], feature_name) AS place
    FROM history_psi
    WHERE is_critical
)
SELECT history, snapshot_dt, if(bool_or(confirmed), 'RETRAIN_RECOMMENDED', 'NO_RETRAIN') AS decision,
       coalesce(string_agg(feature_name, '|' ORDER BY place) FILTER (acting), '') AS critical_act_features,
       coalesce(string_agg(feature_name, '|' ORDER BY place) FILTER (confirmed), '') AS trigger_features
FROM critical
GROUP BY history, snapshot_dt
