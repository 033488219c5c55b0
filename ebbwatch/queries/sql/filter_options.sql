-- needs: score_export
WITH options AS (
    SELECT unnest(['customer_group', 'business_unit', 'risk_tier', 'category_action', 'category', 'customer'])
               AS filter_name,
           '' AS for_customer,
           unnest([customer_group, business_unit, risk_tier, category_action, category, customer]) AS option_value,
           '' AS option_zipcode
    FROM score_export LEFT JOIN location_attrs USING (customer, zipcode)
    UNION
    SELECT 'account', $account FROM score_export
)
SELECT *, row_number() OVER (PARTITION BY filter_name, for_customer ORDER BY option_value, option_zipcode) AS sort_order
FROM options
WHERE option_value IS NOT NULL
