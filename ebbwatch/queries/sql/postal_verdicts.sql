-- needs: postal_normalize
WITH judged AS (
    SELECT zipcode, country, postal_code,
           CASE WHEN coalesce(postal_code, '') = '' THEN 'RULE_NULL_BLANK_ZIP'
                WHEN postal_code SIMILAR TO '0+|[0-9]{1,2}|[A-Z]+|[0-9]{2}WH|[0-9]{3}-[0-9]{3}-[0-9]{2,}|[0-9]+\+'
                     OR postal_code IN ('.', '-') OR starts_with(postal_code, '+')
                     OR regexp_matches(postal_code, '[/(*^]') THEN 'RULE_STRUCTURAL_PATTERN'
                WHEN country_iso = 'US' AND postal_code SIMILAR TO '[0-9]{4}' THEN 'RULE_4DIGIT_US_SUSPICIOUS'
                WHEN NOT regexp_full_match(postal_code, CASE
                     WHEN country_iso IN ('US', 'MX', 'TH', 'DE', 'FR') THEN '[0-9]{5}'
                     WHEN country_iso IN ('CN', 'IN', 'RO') THEN '[0-9]{6}'
                     WHEN country_iso = 'AU' THEN '[0-9]{4}'
                     WHEN country_iso = 'TW' THEN '[0-9]{3,6}'
                     WHEN country_iso = 'VN' THEN '[0-9]{5,6}'
                     WHEN country_iso = 'BR' THEN '[0-9]{5}-?[0-9]{3}'
                     WHEN country_iso = 'CA' THEN '[A-Z][0-9][A-Z][' || $white_space || ']?[0-9][A-Z][0-9]'
                     WHEN country_iso = 'GB' THEN '[A-Z]{1,2}[0-9][A-Z0-9]?[' || $white_space || ']?[0-9][A-Z]{2}'
                     END) THEN 'FORMAT_' || country_iso
                ELSE 'PASS' END AS rule
    FROM postal_normalize
)
SELECT *, if(rule = 'PASS', 'VALID', 'ANOMALY') AS status FROM judged
