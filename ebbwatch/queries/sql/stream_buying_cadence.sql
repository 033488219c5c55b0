-- needs: purchase_gaps
SELECT $series, count(*) AS purchase_days, min(purchase_dt) AS first_purchase_dt,
       max(purchase_dt) AS last_purchase_dt, median(gap_days) AS median_gap,
       (DATE '2026-09-21' - max(purchase_dt))::INT AS recency_days,
       (DATE '2026-09-21' - max(purchase_dt)) / median(gap_days) AS overdue_ratio
FROM purchase_gaps
WHERE business_unit IS NOT NULL AND purchase_dt <= DATE '2026-09-21'
GROUP BY $series
