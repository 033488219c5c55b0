-- needs: score_export
SELECT DISTINCT customer, zipcode, customer_ids,
       len([id FOR id IN string_split(customer_ids, ',') IF trim(id, $white_space) <> ''])::INT AS id_count,
       CASE id_count WHEN 0 THEN 'MISSING' WHEN 1 THEN 'VALID' ELSE 'MULTIPLE' END AS status,
       salesrep, '' AS account_owner
FROM score_export
