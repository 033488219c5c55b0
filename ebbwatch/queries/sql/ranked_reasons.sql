-- needs: feature_value_texts, feature_contributions
WITH headings(prefix, heading) AS (
    VALUES ('recency_days', 'recency'), ('ratio_recency_to_cycle', 'overdue ratio'),
           ('active_months_12', 'activity'), ('spend_logratio_3m', 'spend trend'),
           ('freq_logratio_3m', 'order trend'), ('net_price_per_unit_ratio', 'price change'),
           ('order_to_invoice', 'fulfilment timing'), ('spend_share_365', 'annual spend share'),
           ('mix_shift', 'mix shift'), ('recency_delta', 'versus account recency')
), titles AS (
    SELECT feature_name, feature_no,
           CASE WHEN heading IS NOT NULL THEN if(ends_with(feature_name, '_all'), 'Account ', 'Category ') || heading
                WHEN feature_name = 'avg_order_value_365_all' THEN 'Average order value'
                ELSE replace(array_to_string(
                    [upper(run[1]) || run[2:] FOR run IN regexp_extract_all(feature_name, '[a-z]+|[^a-z]+')], ''
                ), '_', ' ') END AS title
    FROM model_encoder LEFT JOIN headings ON feature_name ^@ prefix
), reasons AS (
    SELECT * REPLACE (round(shap_value, 9) + 0 AS shap_value)
    FROM feature_value_texts JOIN feature_contributions USING ($series, feature_name) JOIN titles USING (feature_name)
)
SELECT $series,
       (row_number() OVER (PARTITION BY $series ORDER BY abs(shap_value) DESC, feature_no))::INT AS reason_rank,
       feature_name, feature_value, shap_value, if(shap_value > 0, 'risk_up', 'risk_down') AS direction,
       format('{}: {} ({} risk)', title, value_text, if(shap_value > 0, 'raises', 'lowers')) AS reason_text
FROM reasons
