SELECT customerkey, rowseq, harmonizedsoldtocustomername, customername, customergroup, customergroupname,
       CASE WHEN isfinite(creditmax) THEN creditmax END AS creditmax,
       customerid, salesrep, dataareaid, intercompanyflag, salesregion, reportingsegment, inventsiteid,
       count(*) OVER (PARTITION BY customerkey) AS version_count
FROM dimcustomer
WHERE customerkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customerkey ORDER BY rowseq) = 1
