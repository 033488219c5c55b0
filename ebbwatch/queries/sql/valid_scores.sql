SELECT * FROM score_log
WHERE trim(customer, $white_space) <> '' AND trim(business_unit, $white_space) <> ''
  AND trim(category, $white_space) <> '' AND trim(zipcode, $white_space) <> ''
  AND isodow(snapshot_dt) = 1 AND isfinite(p_14) AND p_14 BETWEEN 0 AND 1
