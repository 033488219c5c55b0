-- needs: feature_maps
WITH long AS (
    SELECT $series, unnest(map_keys(numbers)) AS feature_name, unnest(map_values(numbers)) AS feature_value
    FROM feature_maps
    WHERE snapshot_dt = DATE '2026-09-21' AND score_eligible = 1
), pieces AS (
    SELECT *, round(feature_value, 9) + 0 AS v, printf('%.0f', round_even(v, 0)) AS whole,
           '$' || format('{:,}', round_even(v, 0)::BIGINT) AS dollars,
           round(100 * (if(feature_name LIKE 'net_price%', feature_value, exp(least(feature_value, 100))) - 1), 9) AS c,
           printf('%s %.0f%%', if(c < 0, 'down', 'up'), round_even(abs(c), 0)) AS change
    FROM long
)
SELECT $series, feature_name, feature_value,
       CASE WHEN feature_value IS NULL THEN 'missing'
            WHEN feature_name ^@ 'recency_days' THEN whole || ' days since last purchase'
            WHEN feature_name ^@ 'ratio_recency' THEN printf('%.1fx typical buying cycle', v)
            WHEN feature_name ^@ 'active_months' THEN 'active in ' || whole || ' of last 12 months'
            WHEN feature_name ^@ 'spend_share' OR feature_name ^@ 'mix_shift'
                THEN printf('%.1f percentage points/share', round(100 * feature_value, 9) + 0)
            WHEN feature_name ^@ 'spend_logratio' THEN 'spend ' || change || ' versus comparison period'
            WHEN feature_name ^@ 'freq_logratio' THEN 'order frequency ' || change || ' versus comparison period'
            WHEN feature_name ^@ 'net_price_per_unit_ratio' THEN 'unit price ' || change || ' versus prior period'
            WHEN feature_name ^@ 'order_to_invoice' THEN printf('%.1f average order-to-invoice days', v)
            WHEN feature_name ^@ 'avg_order' THEN 'annual average order value ' || dollars
            WHEN feature_name ^@ 'spend_0_30' OR feature_name ^@ 'spend_181' THEN dollars
            WHEN feature_name ^@ 'freq_0_30' OR feature_name ^@ 'freq_181' THEN whole || ' orders'
            WHEN feature_name ^@ 'median_cycle' THEN whole || '-day typical buying cycle'
            WHEN feature_name ^@ 'recency_delta' THEN whole || '-day category/account recency gap'
            ELSE printf('%.3f', v) END AS value_text
FROM pieces
