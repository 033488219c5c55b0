-- needs: priced_scores
WITH accounts AS (
    SELECT $account, snapshot_dt, account_spend, count(*) AS category_count, max(p_14) AS max_category_risk,
           round(if(sum(spend) > 0, sum(p_14 * spend) / sum(spend), avg(p_14)), 12) AS weighted_risk,
           sum(spend)::DOUBLE AS scored_spend
    FROM priced_scores
    GROUP BY ALL
)
SELECT $account, snapshot_dt, category_count, max_category_risk, weighted_risk,
       round_even(100 * weighted_risk, 0)::INT AS risk_score,
       CASE WHEN weighted_risk >= 0.4 THEN 'High' WHEN weighted_risk >= 0.2 THEN 'Medium' ELSE 'Low' END AS risk_tier,
       account_spend::DOUBLE AS spend_365_all, scored_spend, account_spend::DOUBLE * weighted_risk AS revenue_at_risk,
       CASE 3 * (row_number() OVER (ORDER BY account_spend, $account) - 1) // greatest(count(*) OVER () - 1, 1)
            WHEN 0 THEN 'Low' WHEN 1 THEN 'Mid' ELSE 'High' END AS value_band
FROM accounts
