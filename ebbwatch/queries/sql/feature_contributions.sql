-- needs: leaf_conditions
-- With at most four inputs on a path, the Shapley sum over coalitions of the three others can be
-- written out. Absent inputs are padded with a factor of 1, which changes no Shapley value.
WITH rivals AS (
    SELECT *, list([met, share]) OVER (
               PARTITION BY $series, tree_no, leaf_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS o
    FROM leaf_conditions
), padded AS (
    SELECT $series, feature_name, leaf_value * (met - share) AS swing,
           coalesce(o[1][1], 1) AS a1, coalesce(o[2][1], 1) AS b1, coalesce(o[3][1], 1) AS c1,
           coalesce(o[1][2], 1) AS a0, coalesce(o[2][2], 1) AS b0, coalesce(o[3][2], 1) AS c0
    FROM rivals
    WHERE input_no IS NOT NULL
), parts AS (
    SELECT $series, feature_name,
           swing * ((a0 * b0 * c0 + a1 * b1 * c1) / 4
                    + (a1 * b0 * c0 + a0 * b1 * c0 + a0 * b0 * c1) / 12
                    + (a0 * b1 * c1 + a1 * b0 * c1 + a1 * b1 * c0) / 12) AS part
    FROM padded
    UNION ALL
    SELECT $series, '__BIAS__', leaf_value * product(share)
    FROM leaf_conditions
    GROUP BY $series, tree_no, leaf_no, leaf_value
    UNION ALL
    SELECT $series, feature_name, 0 FROM encode_features, model_encoder WHERE input_no = 0
)
SELECT $series, feature_name, sum(part) AS shap_value FROM parts GROUP BY ALL
