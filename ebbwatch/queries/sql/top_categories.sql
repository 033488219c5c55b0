-- needs: certified_load
WITH spends AS (
    SELECT customer, zipcode, category, sum(amount) AS spend
    FROM certified_load
    WHERE purchase_dt >= (SELECT max(purchase_dt) FROM certified_load) - 365
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER by_spend AS place,
           sum(spend) OVER by_spend - spend < 0.8 * sum(spend) OVER (PARTITION BY customer, zipcode) AS core
    FROM spends
    WINDOW by_spend AS (PARTITION BY customer, zipcode ORDER BY spend DESC, category)
)
SELECT customer, zipcode,
       string_agg(category, ', ' ORDER BY place) FILTER (place <= 3) AS top_3_categories,
       string_agg(category, ', ' ORDER BY place) FILTER (core) AS top_80pct_categories,
       (count(*) FILTER (core))::INT AS n_categories_80pct
FROM ranked
GROUP BY ALL
