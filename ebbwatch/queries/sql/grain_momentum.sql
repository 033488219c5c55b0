-- needs: grain_weeks
WITH totals AS (
    SELECT $series, snapshot_dt,
           (sum(amount) OVER m3)::DOUBLE AS spend_3m_g, coalesce(sum(amount) OVER p3, 0)::DOUBLE AS spend_prev3m_g,
           (sum(amount) OVER m6)::DOUBLE AS spend_6m_g, coalesce(sum(amount) OVER p6, 0)::DOUBLE AS spend_prev6m_g,
           (sum(amount) OVER y)::DOUBLE AS spend_365,
           (sum(invoice_count) OVER m3)::BIGINT AS freq_3m_g,
           coalesce(sum(invoice_count) OVER p3, 0)::BIGINT AS freq_prev3m_g,
           (sum(invoice_count) OVER m6)::BIGINT AS freq_6m_g,
           coalesce(sum(invoice_count) OVER p6, 0)::BIGINT AS freq_prev6m_g,
           (sum(invoice_count) OVER y)::BIGINT AS freq_365,
           count(DISTINCT CASE WHEN invoice_count > 0 THEN last_day(snapshot_dt) END) OVER y AS months
    FROM grain_weeks
    WINDOW weeks AS (PARTITION BY $series ORDER BY snapshot_dt),
           m3 AS (weeks ROWS 12 PRECEDING), p3 AS (weeks ROWS BETWEEN 25 PRECEDING AND 13 PRECEDING),
           m6 AS (weeks ROWS 25 PRECEDING), p6 AS (weeks ROWS BETWEEN 51 PRECEDING AND 26 PRECEDING),
           y AS (weeks ROWS 52 PRECEDING)
)
SELECT * EXCLUDE (months),
       ln((spend_3m_g + 1) / (spend_prev3m_g + 1)) AS spend_logratio_3m_g,
       ln((spend_6m_g + 1) / (spend_prev6m_g + 1)) AS spend_logratio_6m_g,
       ln((freq_3m_g + 1) / (freq_prev3m_g + 1)) AS freq_logratio_3m_g,
       ln((freq_6m_g + 1) / (freq_prev6m_g + 1)) AS freq_logratio_6m_g,
       months::INT AS active_months_12_g
FROM totals
