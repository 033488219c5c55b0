-- needs: weekly_scoring, score_export, reject_log, eligibility_gates
WITH scores AS (
    SELECT *, (SELECT count(*) FROM ranked_reasons r
               WHERE (r.customer, r.business_unit, r.category, r.zipcode)
                   = (s.customer, s.business_unit, s.category, s.zipcode)) AS reasons
    FROM (
        SELECT 'weekly_scoring' AS subject, * FROM weekly_scoring
        UNION ALL BY NAME
        SELECT 'score_export' AS subject, e.*, value_band FROM score_export e JOIN account_risk USING ($account)
    ) s
), accounts AS (
    SELECT *, count(*) OVER (PARTITION BY subject, value_band) AS band_size
    FROM (SELECT DISTINCT subject, $account, weighted_risk, customer_risk_score, value_band, customer_action
          FROM scores)
), panel AS (
    FROM eligibility_gates WHERE snapshot_dt = DATE '2026-09-21'
), results(subject, check_name, checked, failures) AS (
    SELECT subject,
           unnest(['unique_series', 'probability_range', 'tier_matches', 'three_reasons', 'one_snapshot',
                   'eligible_count', 'panel_count']),
           count(*),
           unnest([count(*) - count(DISTINCT ($series)),
                   count(*) - count(*) FILTER (p_14 BETWEEN 0 AND 1),
                   count(*) - count(*) FILTER (risk_tier = if(p_14 >= 0.4, 'High', if(p_14 >= 0.2, 'Medium', 'Low'))),
                   count(*) FILTER (reasons < 3),
                   (count(DISTINCT snapshot_dt) != 1)::BIGINT,
                   (count(*) != (SELECT sum(score_eligible) FROM panel))::BIGINT,
                   (count(*) + (SELECT count(*) FROM reject_log) != (SELECT count(*) FROM panel))::BIGINT])
    FROM scores GROUP BY subject
    UNION ALL
    SELECT subject,
           unnest(['weighted_risk_range', 'risk_score_range', 'band_valid', 'action_present', 'bands_balanced']),
           count(*),
           unnest([count(*) - count(*) FILTER (weighted_risk BETWEEN 0 AND 1),
                   count(*) - count(*) FILTER (customer_risk_score BETWEEN 0 AND 100),
                   count(*) - count(*) FILTER (value_band IN ('Low', 'Mid', 'High')),
                   count(*) - count(customer_action),
                   (max(band_size) - min(band_size) > 1)::BIGINT])
    FROM accounts GROUP BY subject
)
SELECT *, failures = 0 AS passed FROM results
