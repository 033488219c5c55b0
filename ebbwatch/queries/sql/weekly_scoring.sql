-- needs: model_scores, ranked_reasons, action_grid
WITH scores AS (
    SELECT * FROM model_scores JOIN category_panel USING ($series, snapshot_dt)
), accounts AS (
    SELECT $account, round(sum(p_14 * spend_365) / sum(spend_365), 12) AS weighted_risk,
           CASE 3 * (row_number() OVER (ORDER BY spend_365_all, $account) - 1) // greatest(count(*) OVER () - 1, 1)
                WHEN 0 THEN 'Low' WHEN 1 THEN 'Mid' ELSE 'High' END AS value_band
    FROM scores
    GROUP BY $account, spend_365_all
), reasons AS (
    SELECT $series, list(reason_text ORDER BY reason_rank)[:3] AS texts FROM ranked_reasons GROUP BY ALL
)
SELECT $series, snapshot_dt, customergroupname_current AS customer_group, p_14, risk_tier, value_band,
       own.action AS category_action, weighted_risk, round_even(100 * weighted_risk, 0)::INT AS customer_risk_score,
       whole.action AS customer_action, spend_365, spend_365_all, spend_365_all * weighted_risk AS revenue_at_risk,
       texts[1] AS reason_1, texts[2] AS reason_2, texts[3] AS reason_3,
       array_to_string(texts, ' | ') AS reason_summary, 'SCORE_20260921_060000' AS scoring_run_id
FROM scores
JOIN accounts USING ($account)
JOIN reasons USING ($series)
JOIN action_grid own ON own.band = value_band AND own.tier = risk_tier
JOIN action_grid whole ON whole.band = value_band
 AND whole.tier = CASE WHEN weighted_risk >= 0.4 THEN 'High' WHEN weighted_risk >= 0.2 THEN 'Medium' ELSE 'Low' END
