-- needs: grain_lines
WITH mondays AS (
    SELECT $series, min(purchase_dt) AS first_purchase_dt,
           unnest(generate_series(date_trunc('week', min(purchase_dt)), DATE '2026-09-21', INTERVAL 7 DAY))::DATE
               AS snapshot_dt
    FROM grain_lines
    WHERE business_unit IS NOT NULL
    GROUP BY $series
)
SELECT $series, snapshot_dt, first_purchase_dt, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, count(DISTINCT invoiceid) AS invoice_count,
       coalesce(sum(lead_days), 0)::BIGINT AS lead_days_sum, count(lead_days) AS lead_days_count,
       max(max(purchase_dt)) OVER (PARTITION BY $series ORDER BY snapshot_dt) AS last_purchase_dt
FROM mondays
LEFT JOIN (SELECT *, visible_dt AS snapshot_dt FROM grain_lines) USING ($series, snapshot_dt)
GROUP BY $series, snapshot_dt, first_purchase_dt
