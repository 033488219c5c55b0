-- needs: judged_lines, location_attrs
WITH stages(stage_no, stage) AS (
    VALUES (0, 'Invoice'), (1, 'After adding Customer table'), (2, 'After adding Product table'),
           (3, 'After adding Warehouse table'), (4, 'Dropping Blank/Unassigned names'),
           (5, 'After ZIP Validation (VALID only)'), (6, 'Only OEM and Stocking Dealers'),
           (7, 'Invoicedate not null'), (8, 'Invoicedate >= 1 Jan, 2023'), (9, 'Intercompany = N'),
           (10, 'Netamountextended > 0'), (11, 'Quantity > 0'), (12, 'Dataareaid == dex (required)')
), reached AS (
    SELECT l.customer, l.zipcode, postal_code, amount,
           CASE WHEN stages_passed < 4 THEN stages_passed
                WHEN rule <> 'PASS' THEN 4
                WHEN a.customer IS NULL THEN 5
                WHEN purchase_dt IS NULL THEN 6
                WHEN purchase_dt < DATE '2023-01-01' THEN 7
                WHEN NOT is_external THEN 8
                WHEN coalesce(amount, 0) <= 0 THEN 9
                WHEN coalesce(quantity, 0) <= 0 THEN 10
                WHEN NOT own_entity THEN 11
                ELSE 12 END AS last_stage
    FROM judged_lines l
    LEFT JOIN location_attrs a ON a.customer = l.customer AND a.zipcode = l.postal_code
)
SELECT stage_no, stage, count(last_stage) AS row_count, coalesce(sum(amount), 0)::DOUBLE AS sales_amount,
       CASE WHEN stage_no > 0 THEN count(DISTINCT customer) END AS customers,
       count(DISTINCT if(stage_no <= 4, zipcode, postal_code)) AS zipcodes
FROM stages LEFT JOIN reached ON last_stage >= stage_no
GROUP BY stage_no, stage
