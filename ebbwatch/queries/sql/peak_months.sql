-- needs: certified_load
WITH months AS (
    SELECT customer, zipcode, purchase_dt >= DATE '2025-09-21' AS recent,
           strftime(purchase_dt, '%b-%y') AS label, sum(amount) AS spend
    FROM certified_load
    WHERE purchase_dt BETWEEN DATE '2024-09-21' AND DATE '2026-09-20'
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer, zipcode, recent ORDER BY spend DESC, label) AS place
    FROM months
)
SELECT customer, zipcode,
       max(label) FILTER (recent AND place = 1) AS recent_peak_1,
       max(label) FILTER (recent AND place = 2) AS recent_peak_2,
       max(label) FILTER (recent AND place = 3) AS recent_peak_3,
       max(label) FILTER (NOT recent AND place = 1) AS prior_peak_1,
       max(label) FILTER (NOT recent AND place = 2) AS prior_peak_2,
       max(label) FILTER (NOT recent AND place = 3) AS prior_peak_3
FROM ranked
GROUP BY ALL
