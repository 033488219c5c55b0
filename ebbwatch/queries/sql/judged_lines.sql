-- needs: matched_lines, postal_verdicts
SELECT l.*, v.postal_code, v.rule,
       coalesce(lower(trim(l.dataareaid, $white_space)) = 'dex', false) AS own_entity,
       coalesce(trim(l.intercompanyflag, $white_space) = 'N', false) AS is_external
FROM matched_lines l
JOIN postal_verdicts v ON v.zipcode IS NOT DISTINCT FROM l.zipcode AND v.country IS NOT DISTINCT FROM l.country
