-- needs: drift_baseline
WITH counted AS (
    SELECT history, snapshot_dt, feature_name, number, level, count(*) AS n
    FROM monitored_values WHERE scored GROUP BY ALL
), named AS (
    SELECT c.*, CASE WHEN number IS NULL AND level IS NULL THEN '__MISSING__'
                     WHEN level IS NOT NULL THEN coalesce(b.category_value, '__OTHER__') END AS bin_name
    FROM counted c LEFT JOIN drift_baseline b ON b.feature_name = c.feature_name AND b.category_value = c.level
), binned AS (
    SELECT history, snapshot_dt, feature_name, bin_index, category_value, sum(n) AS total,
           coalesce(sum(n) FILTER (
               category_value = bin_name
               OR (category_value IS NULL AND number >= coalesce(lower_bound, '-inf'::DOUBLE)
                   AND number < coalesce(upper_bound, 'inf'::DOUBLE))), 0)::BIGINT AS hits
    FROM named JOIN drift_baseline USING (feature_name)
    GROUP BY history, snapshot_dt, feature_name, bin_index, category_value
)
SELECT history, snapshot_dt, feature_name, bin_index, category_value, hits AS row_count, hits / total AS proportion
FROM binned
