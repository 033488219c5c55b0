-- needs: later_invoices
WITH lines AS (
    SELECT * REPLACE (if(isfinite(netamountextended), netamountextended + 0, NULL) AS netamountextended)
    FROM (SELECT 1 AS week, * FROM factsalesinvoice UNION ALL BY NAME SELECT 2 AS week, * FROM later_invoices)
), versions(table_name, week, key_value, rowseq, content) AS (
    SELECT 'dimcustomer', 1, customerkey, rowseq, to_json(t) FROM dimcustomer t
    UNION ALL SELECT 'dimcustomer', 2, customerkey, rowseq, to_json(t) FROM dimcustomer_next t
    UNION ALL SELECT 'dimproduct', 1, productkey, rowseq, to_json(t) FROM dimproduct t
    UNION ALL SELECT 'dimproduct', 2, productkey, rowseq, to_json(t) FROM dimproduct_next t
    UNION ALL SELECT 'dimwarehouselocation', 1, warehouselocationkey, rowseq, to_json(t) FROM dimwarehouselocation t
    UNION ALL
    SELECT 'dimwarehouselocation', 2, warehouselocationkey, rowseq, to_json(t) FROM dimwarehouselocation_next t
    UNION ALL SELECT 'dimcustomershipto', 1, customershiptokey, rowseq, to_json(t) FROM dimcustomershipto t
    UNION ALL SELECT 'dimcustomershipto', 2, customershiptokey, rowseq, to_json(t) FROM dimcustomershipto_next t
), contents(table_name, week, key_value, content, amount) AS (
    SELECT 'factsalesinvoice', week, invoiceid, list_sort(list(json_merge_patch(to_json(l), '{"week": null}')::TEXT)),
           sum(try_cast(netamountextended::VARCHAR AS DECIMAL(18, 4)))::DOUBLE
    FROM lines l GROUP BY week, invoiceid
    UNION ALL
    SELECT table_name, week, key_value, [json_merge_patch(arg_min(content, rowseq), '{"rowseq": null}')::TEXT], NULL
    FROM versions GROUP BY table_name, week, key_value
)
SELECT table_name, key_value,
       CASE WHEN min(week) = 2 THEN 'ADDED' WHEN max(week) = 1 THEN 'REMOVED' ELSE 'CHANGED' END AS change_type,
       max(amount) FILTER (week = 1) AS previous_amount, max(amount) FILTER (week = 2) AS current_amount
FROM contents
GROUP BY table_name, key_value
HAVING count(*) = count(DISTINCT content)
