-- needs: certified_load
WITH days AS (
    SELECT DISTINCT $series, purchase_dt FROM certified_load
    WHERE business_unit IS NOT NULL AND purchase_dt <= DATE '2026-09-21'
), followed AS (
    SELECT d.*, count(later.category) AS account_purchases,
           count(*) FILTER (later.category = d.category) AS series_purchases
    FROM days d
    LEFT JOIN days later
        ON later.customer = d.customer AND later.business_unit = d.business_unit AND later.zipcode = d.zipcode
        AND later.purchase_dt BETWEEN d.purchase_dt + 1 AND d.purchase_dt + 180
    GROUP BY ALL
), lives AS (
    SELECT category,
           (coalesce(min(purchase_dt + 180) FILTER (lapses), DATE '2026-09-21') - min(purchase_dt))::INT AS duration,
           coalesce(arg_min(account_purchases > 0, purchase_dt) FILTER (lapses), false) AS is_lost
    FROM (SELECT *, series_purchases = 0 AND purchase_dt + 180 <= DATE '2026-09-21' AS lapses FROM followed)
    GROUP BY $series
), steps AS (
    SELECT category, duration_days, count(*) AS at_risk,
           count(*) FILTER (duration = duration_days AND is_lost) AS lost,
           count(*) FILTER (duration = duration_days AND NOT is_lost) AS censored
    FROM (SELECT DISTINCT category, duration AS duration_days FROM lives) JOIN lives USING (category)
    WHERE duration >= duration_days
    GROUP BY ALL
)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY category ORDER BY duration_days) AS survival FROM steps
