-- needs: grain_lines
WITH days AS (
    SELECT $series, purchase_dt, sum(amount)::DOUBLE AS amount, sum(quantity)::BIGINT AS quantity,
           count(DISTINCT invoiceid) AS invoice_count,
           (purchase_dt - lag(purchase_dt) OVER (PARTITION BY $series ORDER BY purchase_dt))::INT AS gap_days
    FROM grain_lines
    GROUP BY $series, purchase_dt
)
SELECT *, count(gap_days) OVER so_far AS n_gaps_running, median(gap_days) OVER so_far AS median_gap,
       lead(purchase_dt) OVER so_far AS next_purchase_dt,
       min(purchase_dt) OVER (PARTITION BY $series) AS first_purchase_dt,
       max(purchase_dt) OVER (PARTITION BY $series) AS final_purchase_dt
FROM days
WINDOW so_far AS (PARTITION BY $series ORDER BY purchase_dt)
