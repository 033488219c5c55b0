-- needs: grain_weeks
WITH means AS (
    SELECT $series, snapshot_dt,
           (sum(amount) OVER m3)::DOUBLE / nullif(sum(quantity) OVER m3, 0) AS price,
           (sum(amount) OVER p3)::DOUBLE / nullif(sum(quantity) OVER p3, 0) AS earlier_price,
           sum(lead_days_sum) OVER m3 / nullif(sum(lead_days_count) OVER m3, 0) AS wait,
           sum(lead_days_sum) OVER p3 / nullif(sum(lead_days_count) OVER p3, 0) AS earlier_wait
    FROM grain_weeks
    WINDOW weeks AS (PARTITION BY $series ORDER BY snapshot_dt),
           m3 AS (weeks ROWS 12 PRECEDING), p3 AS (weeks ROWS BETWEEN 25 PRECEDING AND 13 PRECEDING)
)
SELECT $series, snapshot_dt, price AS net_price_per_unit_3m_g, earlier_price AS net_price_per_unit_prev3m_g,
       price / earlier_price AS net_price_per_unit_ratio_3m_g,
       ln(price / earlier_price) AS net_price_per_unit_logratio_3m_g,
       wait AS order_to_invoice_days_3m_g, earlier_wait AS order_to_invoice_days_prev3m_g,
       wait - earlier_wait AS order_to_invoice_days_delta_3m_g
FROM means
