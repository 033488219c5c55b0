-- needs: feature_maps, temporal_split
WITH train AS (
    SELECT numbers, texts FROM feature_maps JOIN temporal_split USING ($series, snapshot_dt) WHERE split = 'train'
), level_counts AS (
    SELECT feature_name, level, count(*) AS n
    FROM (SELECT unnest(map_keys(texts)) AS feature_name, unnest(map_values(texts)) AS level FROM train)
    GROUP BY ALL
)
SELECT feature_name, 'numeric' AS feature_type, coalesce(median(value), 0) AS fill_number,
       NULL::VARCHAR AS fill_text, []::VARCHAR[] AS levels
FROM (SELECT unnest(map_keys(numbers)) AS feature_name, unnest(map_values(numbers)) AS value FROM train)
GROUP BY feature_name
UNION ALL
SELECT feature_name, 'categorical', NULL, first(level ORDER BY n DESC, level), list(level ORDER BY level)
FROM level_counts
GROUP BY feature_name
