-- needs: current_customers, current_products, current_warehouses
SELECT f.invoiceid, c.customerkey, trim(c.harmonizedsoldtocustomername, $white_space) AS customer,
       c.intercompanyflag, f.productkey, p.productname, p.itemid, p.mgrl1 AS category, p.primaryvendorgroup,
       w.bulevel1 AS business_unit, w.bulevel2, w.bulevel3,
       f.invoicedate::DATE AS purchase_dt, f.salesordercreateddate::DATE AS salesorder_dt,
       try_cast(f.netamountextended::VARCHAR AS DECIMAL(18, 4)) AS amount,
       f.quantity, f.dataareaid, f.zipcode, f.country, f.city, f.state,
       CASE WHEN c.customerkey IS NULL THEN 0
            WHEN coalesce(upper(trim(p.mgrl1, $white_space)), '') IN ('', 'UNASSIGNED', 'N/A', 'I/N', 'I/C') THEN 1
            WHEN w.warehouselocationkey IS NULL THEN 2
            WHEN coalesce(upper(customer), '') IN ('', '0', 'UNASSIGNED') THEN 3
            ELSE 4 END AS stages_passed
FROM factsalesinvoice f
LEFT JOIN current_customers c ON c.customerkey = f.invoiceaccountcustomerkey
LEFT JOIN current_products p ON p.productkey = f.productkey
LEFT JOIN current_warehouses w ON w.warehouselocationkey = f.warehouselocationkey
