-- needs: certified_load
SELECT $series, date_trunc('week', purchase_dt + 6)::DATE AS snapshot_dt, count(*) AS line_count,
       sum(amount)::DOUBLE AS amount, sum(quantity)::BIGINT AS quantity,
       count(DISTINCT invoiceid) AS invoice_count, max(purchase_dt) AS last_purchase_dt
FROM certified_load
WHERE business_unit IS NOT NULL
GROUP BY ALL
