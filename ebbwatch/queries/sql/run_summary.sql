-- needs: category_labels, score_export
SELECT snapshot_dt, l.*, s.* EXCLUDE (snapshot_dt), a.*
FROM (
    SELECT count(*) AS panel_rows, count(label) AS labels_resolved,
           count(*) FILTER (label = 1) AS labels_positive, count(*) FILTER (label = 0) AS labels_negative
    FROM category_labels
) l, (
    SELECT max(snapshot_dt) AS snapshot_dt, count(*) AS scored, count(*) FILTER (risk_tier = 'High') AS tier_high,
           count(*) FILTER (risk_tier = 'Medium') AS tier_medium, count(*) FILTER (risk_tier = 'Low') AS tier_low,
           min(p_14) AS p_min, avg(p_14) AS p_mean, max(p_14) AS p_max
    FROM score_export
) s, (
    SELECT count(*) AS accounts, count(*) FILTER (value_band = 'High') AS band_high,
           count(*) FILTER (value_band = 'Mid') AS band_mid, count(*) FILTER (value_band = 'Low') AS band_low
    FROM account_risk
) a
