-- needs: monitored_values
WITH features AS (
    SELECT feature_name, bool_or(level IS NOT NULL) AS categorical, count(*) FILTER (in_baseline) AS total,
           count(*) FILTER (in_baseline AND number IS NULL AND level IS NULL) AS missing,
           quantile_cont(number, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]) FILTER (in_baseline) AS deciles
    FROM monitored_values
    GROUP BY feature_name
), edges AS (
    SELECT feature_name, coalesce(list_sort(list_distinct([round(q, 9) + 0 FOR q IN deciles]))[2:-2], []) AS cuts
    FROM features
    WHERE NOT categorical
), ranges AS (
    SELECT feature_name, unnest(list_prepend(NULL, cuts)) AS lower_bound, unnest(list_append(cuts, NULL)) AS upper_bound
    FROM edges
), bins AS (
    SELECT r.feature_name, 0 AS part, lower_bound, upper_bound, NULL AS category_value, count(number) AS row_count
    FROM ranges r
    LEFT JOIN (SELECT * FROM monitored_values WHERE in_baseline) v ON v.feature_name = r.feature_name
     AND number >= coalesce(lower_bound, '-inf'::DOUBLE) AND number < coalesce(upper_bound, 'inf'::DOUBLE)
    GROUP BY r.feature_name, lower_bound, upper_bound
    UNION ALL
    SELECT feature_name, 0, NULL, NULL, level, count(*)
    FROM monitored_values WHERE in_baseline AND level IS NOT NULL GROUP BY feature_name, level
    UNION ALL SELECT feature_name, 1, NULL, NULL, '__OTHER__', 0 FROM features WHERE categorical
    UNION ALL SELECT feature_name, 2, NULL, NULL, '__MISSING__', missing FROM features
)
SELECT feature_name,
       (row_number() OVER (
           PARTITION BY feature_name ORDER BY part, lower_bound NULLS FIRST, row_count DESC, category_value
       ) - 1)::INT AS bin_index,
       lower_bound, upper_bound, category_value, row_count, row_count / greatest(total, 1) AS proportion
FROM bins JOIN features USING (feature_name)
