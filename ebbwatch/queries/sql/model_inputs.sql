WITH inputs AS (
    SELECT feature_name, feature_no, fill_number, fill_text, NULL AS level, NULL AS level_no
    FROM model_encoder WHERE feature_type = 'numeric'
    UNION ALL
    SELECT feature_name, feature_no, fill_number, fill_text, unnest(levels), generate_subscripts(levels, 1) - 1
    FROM model_encoder WHERE feature_type = 'categorical'
)
SELECT *, concat_ws('__', feature_name, level_no) AS input_name,
       (row_number() OVER (ORDER BY level IS NOT NULL, feature_no, level_no) - 1)::INT AS input_no
FROM inputs
