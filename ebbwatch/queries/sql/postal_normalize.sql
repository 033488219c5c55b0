WITH typed AS (
    SELECT zipcode, country, count(*) AS line_count,
           upper(trim(zipcode, $white_space)) AS code, upper(trim(country, $white_space)) AS land
    FROM factsalesinvoice
    GROUP BY zipcode, country
)
SELECT zipcode, country,
       CASE WHEN code SIMILAR TO '[0-9]+\.0' THEN code[:-3]
            WHEN code SIMILAR TO '[0-9]{5}-[0-9]{4}' THEN code[:5]
            WHEN code SIMILAR TO '([A-Z][0-9]){3}' THEN code[:3] || ' ' || code[4:]
            ELSE code END AS postal_code,
       CASE WHEN land IN ('US', 'USA', 'UNITED STATES') THEN 'US'
            WHEN land IN ('CA', 'CAN', 'CANADA') THEN 'CA'
            WHEN land IN ('MEX', 'MEXICO') THEN 'MX'
            WHEN land IN ('CHN', 'CHINA') THEN 'CN'
            WHEN land IN ('TWN', 'TAIWAN') THEN 'TW'
            WHEN land IN ('IND', 'INDIA') THEN 'IN'
            WHEN land IN ('THA', 'THAILAND') THEN 'TH'
            WHEN land IN ('VNM', 'VIETNAM') THEN 'VN'
            WHEN land IN ('ROU', 'ROMANIA') THEN 'RO'
            WHEN land IN ('AUS', 'AUSTRALIA') THEN 'AU'
            WHEN land IN ('BRA', 'BRAZIL') THEN 'BR'
            WHEN land IN ('DEU', 'GER', 'GERMANY') THEN 'DE'
            WHEN land IN ('GBR', 'UK', 'UNITED KINGDOM') THEN 'GB'
            WHEN land IN ('FRA', 'FRANCE') THEN 'FR' END AS country_iso,
       line_count
FROM typed
