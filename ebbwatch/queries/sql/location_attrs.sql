-- needs: judged_lines
WITH external_keys AS (
    SELECT * FROM dimcustomer
    WHERE trim(intercompanyflag, $white_space) = 'N'
    QUALIFY row_number() OVER (PARTITION BY customerkey ORDER BY rowseq) = 1
), revenues AS (
    SELECT customer, postal_code AS zipcode, customerkey, sum(amount) AS revenue
    FROM judged_lines
    WHERE stages_passed = 4 AND rule = 'PASS' AND amount > 0 AND quantity > 0 AND own_entity
    GROUP BY ALL
), candidates AS (
    SELECT *, sum(revenue) OVER same_group AS group_revenue,
           list(nullif(trim(customerid, $white_space), '')) OVER same_group AS ids
    FROM revenues JOIN external_keys USING (customerkey)
    WHERE lower(trim(customergroupname, $white_space)) IN ('oem', 'stocking dealer')
    WINDOW same_group AS (PARTITION BY customer, zipcode, customergroupname)
)
SELECT customer, zipcode, customergroupname AS customer_group,
       nullif(trim(customergroup, $white_space), '') AS group_code,
       CASE WHEN isfinite(creditmax) THEN creditmax END AS creditmax,
       nullif(trim(salesrep, $white_space), '') AS salesrep,
       nullif(trim(inventsiteid, $white_space), '') AS servicingbranch,
       coalesce(array_to_string(list_sort(list_distinct(ids)), ', '), '') AS customer_ids
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY customer, zipcode ORDER BY group_revenue DESC, customergroupname, revenue DESC, customerkey
) = 1
