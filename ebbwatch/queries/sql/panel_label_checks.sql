-- needs: category_labels, account_labels
WITH panel_rows AS (
    SELECT 'category_labels' AS subject, $series, snapshot_dt FROM category_labels
    UNION ALL
    SELECT 'account_labels', customer, business_unit, '', zipcode, snapshot_dt FROM account_labels
), aged AS (
    SELECT *, max(snapshot_dt) OVER () - snapshot_dt AS age FROM category_labels
), results(subject, check_name, checked, failures) AS (
    SELECT subject, unnest(['nonempty', 'unique_key', 'zipcode_present', 'mondays_only']), count(*),
           count(*) - unnest([count(*), count(DISTINCT ($series, snapshot_dt)), count(zipcode),
                              count(*) FILTER (isodow(snapshot_dt) = 1)])
    FROM panel_rows GROUP BY subject
    UNION ALL
    SELECT 'category_labels',
           unnest(['label_binary', 'label_mature', 'account_active', 'label_matches_retention']), count(*),
           count(*) - unnest([count(*) FILTER (label IN (0, 1)), count(*) FILTER (age >= 194),
                              count(*) FILTER (account_future_days > 0),
                              count(*) FILTER ((label = 1) = (category_future_days = 0))])
    FROM aged WHERE label IS NOT NULL
    UNION ALL
    SELECT 'category_labels', unnest(['latest_unlabelled', 'latest_scorable']), count(*),
           unnest([count(*) FILTER (label IS NOT NULL OR train_eligible <> 0),
                   (count(*) FILTER (score_eligible = 1) = 0)::BIGINT])
    FROM aged WHERE age = 0
)
SELECT *, failures = 0 AS passed FROM results
