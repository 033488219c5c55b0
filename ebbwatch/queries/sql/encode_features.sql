-- needs: encoded_rows
SELECT $series, input_no, input_name, inputs[input_no + 1] AS input_value
FROM encoded_rows, model_inputs
WHERE snapshot_dt = DATE '2026-09-21' AND score_eligible = 1
