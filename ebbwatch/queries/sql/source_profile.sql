WITH counts(metric, detail, row_count) AS (
    SELECT 'rows', 'factsalesinvoice', count(*) FROM factsalesinvoice
    UNION ALL SELECT 'rows', 'dimcustomer', count(*) FROM dimcustomer
    UNION ALL SELECT 'rows', 'dimproduct', count(*) FROM dimproduct
    UNION ALL SELECT 'rows', 'dimwarehouselocation', count(*) FROM dimwarehouselocation
    UNION ALL SELECT 'rows', 'dimcustomershipto', count(*) FROM dimcustomershipto
    UNION ALL SELECT 'customer_group', coalesce(customergroupname, '__MISSING__'), count(*)
        FROM dimcustomer GROUP BY 2
    UNION ALL SELECT 'dirty', 'other_entity', count(*) FROM factsalesinvoice
        WHERE lower(trim(dataareaid, $white_space)) IS DISTINCT FROM 'dex'
    UNION ALL SELECT 'dirty', 'nonpositive_revenue', count(*) FROM factsalesinvoice
        WHERE isfinite(netamountextended) AND netamountextended <= 0
    UNION ALL SELECT 'dirty', 'zero_quantity', count(*) FROM factsalesinvoice WHERE quantity <= 0
    UNION ALL SELECT 'dirty', 'null_invoice_date', count(*) FROM factsalesinvoice WHERE invoicedate IS NULL
    UNION ALL SELECT 'dirty', 'intercompany_customers', count(*) FROM dimcustomer WHERE intercompanyflag = 'Y'
    UNION ALL SELECT 'dirty', 'junk_harmonized_names', count(*) FROM dimcustomer
        WHERE coalesce(upper(trim(harmonizedsoldtocustomername, $white_space)), '') IN ('', '0', 'UNASSIGNED')
    UNION ALL SELECT 'dirty', 'junk_product_rows', count(*) FROM dimproduct
        WHERE upper(mgrl1) IN ('UNASSIGNED', 'N/A', 'I/N', 'I/C')
    UNION ALL SELECT 'grain', 'multi_zip_customers', count(customername)
        FROM (SELECT customername FROM dimcustomershipto GROUP BY 1 HAVING count(DISTINCT zipcode) > 1)
)
SELECT *, NULL::DATE AS date_value FROM counts
UNION ALL SELECT 'invoice_date', 'min', NULL, min(invoicedate)::DATE FROM factsalesinvoice
UNION ALL SELECT 'invoice_date', 'max', NULL, max(invoicedate)::DATE FROM factsalesinvoice
