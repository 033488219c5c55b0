-- needs: feature_maps, model_inputs
SELECT $series, snapshot_dt, score_eligible,
       [CASE WHEN i.level IS NULL THEN coalesce(numbers[i.feature_name], i.fill_number)
             ELSE (coalesce(texts[i.feature_name], i.fill_text) = i.level)::DOUBLE END
        FOR i IN layout] AS inputs
FROM feature_maps, (SELECT list(model_inputs ORDER BY input_no) AS layout FROM model_inputs)
