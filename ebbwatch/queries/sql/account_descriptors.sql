-- needs: grain_weeks, location_attrs
WITH accounts AS (
    SELECT * FROM grain_weeks WHERE category = ''
), breadth AS (
    SELECT $account, snapshot_dt,
           count(DISTINCT l.category) FILTER (visible_dt BETWEEN snapshot_dt - 364 AND snapshot_dt) AS categories
    FROM accounts
    JOIN (SELECT DISTINCT $series, visible_dt FROM grain_lines WHERE category <> '') l USING ($account)
    GROUP BY ALL
)
SELECT $account, snapshot_dt, (snapshot_dt - first_purchase_dt)::INT AS tenure_days_all,
       (sum(amount) OVER y)::DOUBLE / nullif(sum(invoice_count) OVER y, 0) AS avg_order_value_365_all,
       (sum(amount) OVER m3)::DOUBLE / nullif(sum(invoice_count) OVER m3, 0) AS avg_order_value_90_all,
       (count(nullif(invoice_count, 0)) OVER y)::INT AS active_days_365_all,
       categories::INT AS distinct_mgrl1_365_all,
       stddev_samp(amount::DOUBLE) OVER (weeks ROWS 25 PRECEDING) AS spend_volatility_6m_all,
       customer_group AS customergroupname_current,
       if(last_purchase_dt IS NULL, NULL, creditmax) AS creditmax_current,
       if(last_purchase_dt IS NULL, NULL, salesrep) AS salesrep_current
FROM accounts JOIN breadth USING ($account, snapshot_dt) JOIN location_attrs USING (customer, zipcode)
WINDOW weeks AS (PARTITION BY $account ORDER BY snapshot_dt),
       m3 AS (weeks ROWS 12 PRECEDING), y AS (weeks ROWS 52 PRECEDING)
