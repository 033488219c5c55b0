-- needs: certified_load, postal_anomalies
SELECT table_name, DATE '2026-09-21' AS snapshot_week, row_count
FROM (
    SELECT 'factsalesinvoice' AS table_name, count(*) AS row_count FROM factsalesinvoice
    UNION ALL SELECT 'dimcustomer', count(*) FROM dimcustomer
    UNION ALL SELECT 'dimproduct', count(*) FROM dimproduct
    UNION ALL SELECT 'dimwarehouselocation', count(*) FROM dimwarehouselocation
    UNION ALL SELECT 'dimcustomershipto', count(*) FROM dimcustomershipto
    UNION ALL SELECT 'weekly_snapshot', count(*) FROM factsalesinvoice
    UNION ALL SELECT 'certified_load', count(*) FROM certified_load
    UNION ALL SELECT 'location_attrs', count(*) FROM location_attrs
    UNION ALL SELECT 'postal_anomalies', count(*) FROM postal_anomalies
    UNION ALL SELECT 'load_funnel', 13
)
