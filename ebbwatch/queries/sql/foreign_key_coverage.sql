WITH matches(dimension, invoice_rows, matched_rows) AS (
    SELECT 'dimcustomer', count(*),
           count(*) FILTER (invoiceaccountcustomerkey IN (SELECT customerkey FROM dimcustomer))
    FROM factsalesinvoice
    UNION ALL
    SELECT 'dimproduct', count(*), count(*) FILTER (productkey IN (SELECT productkey FROM dimproduct))
    FROM factsalesinvoice
    UNION ALL
    SELECT 'dimwarehouselocation', count(*),
           count(*) FILTER (warehouselocationkey IN (SELECT warehouselocationkey FROM dimwarehouselocation))
    FROM factsalesinvoice
    UNION ALL
    SELECT 'dimcustomershipto', count(*),
           count(*) FILTER (customershiptokey IN (SELECT customershiptokey FROM dimcustomershipto))
    FROM factsalesinvoice
)
SELECT *, round(100000 * matched_rows / greatest(invoice_rows, 1)) / 1000 AS coverage_pct,
       coverage_pct = 100 AS passed
FROM matches
