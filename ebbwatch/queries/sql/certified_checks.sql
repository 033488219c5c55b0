-- needs: certified_load, load_funnel
WITH lines AS (
    SELECT 'conformed_lines' AS subject, own_entity, amount, quantity, purchase_dt, customer
    FROM judged_lines WHERE stages_passed = 4
    UNION ALL
    SELECT 'certified_load', true, amount, quantity, purchase_dt, customer FROM certified_load
), results(subject, check_name, checked, failures) AS (
    SELECT subject,
           unnest(['entity', 'positive_amount', 'positive_quantity', 'date_valid', 'name_valid', 'nonempty']),
           count(*),
           count(*) - unnest([count(*) FILTER (own_entity), count(*) FILTER (amount > 0),
                              count(*) FILTER (quantity > 0), count(*) FILTER (purchase_dt >= DATE '2023-01-01'),
                              count(*) FILTER (upper(customer) NOT IN ('', '0', 'UNASSIGNED')), count(*)])
    FROM lines GROUP BY subject
    UNION ALL
    SELECT 'location_attrs', 'unique_location', count(*), count(*) - count(DISTINCT (customer, zipcode))
    FROM location_attrs
    UNION ALL
    SELECT 'location_attrs', 'group_in_scope', count(*),
           count(*) FILTER (lower(trim(customer_group, $white_space)) NOT IN ('oem', 'stocking dealer'))
    FROM location_attrs
    UNION ALL
    SELECT 'load_funnel', 'never_grows', count(*), count(*) FILTER (grew)
    FROM (SELECT row_count > lag(row_count) OVER (ORDER BY stage_no) AS grew FROM load_funnel)
    UNION ALL
    SELECT 'snapshot_registry', 'has_success', count(*),
           (count(*) FILTER (dataset_name = 'master_weekly' AND status = 'SUCCESS') = 0)::BIGINT
    FROM snapshot_registry
)
SELECT *, failures = 0 AS passed FROM results
