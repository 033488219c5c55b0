-- needs: grain_recency, grain_momentum
WITH failures AS (
    SELECT $series, snapshot_dt,
           CASE WHEN snapshot_dt + 194 > DATE '2026-09-21' THEN 'LABEL_NOT_MATURE' END AS young,
           CASE WHEN recency_days IS NULL THEN 'NO_PRIOR_PURCHASE' END AS unseen,
           CASE WHEN observed_cycle_days IS NULL THEN 'NO_OBSERVED_CYCLE' END AS no_cycle,
           CASE WHEN coalesce(recency_days, 90) >= 90 THEN 'RECENCY_GE_90' END AS lapsed,
           CASE WHEN coalesce(n_gaps_running, 0) < 2 THEN 'INSUFFICIENT_GAPS' END AS few_gaps,
           CASE WHEN active_months_12_g < 2 THEN 'INSUFFICIENT_ACTIVE_MONTHS' END AS few_months
    FROM grain_recency JOIN grain_momentum USING ($series, snapshot_dt)
), reasons AS (
    SELECT *, concat_ws('|', young, unseen, no_cycle, few_gaps, few_months) AS train_ineligible_reason,
           concat_ws('|', unseen, lapsed, few_gaps, few_months) AS score_ineligible_reason
    FROM failures
)
SELECT $series, snapshot_dt, (train_ineligible_reason = '')::INT AS train_eligible, train_ineligible_reason,
       (score_ineligible_reason = '')::INT AS score_eligible, score_ineligible_reason
FROM reasons
