WITH picked AS (
    SELECT region_code, line_no, fields[list_position(headers, 'Jahr')] AS jahr,
        fields[list_position(headers, 'Geschlecht - Total')] AS total
    FROM {{named_fields}}
    WHERE kind = 'annual_population' AND is_newest
)
SELECT region_code, line_no, try_cast(jahr || '-01-01' AS DATE) AS date,
    try_cast(total AS BIGINT) AS population
FROM picked
WHERE regexp_full_match(jahr, '[1-9][0-9]{3}') AND regexp_full_match(total, '[0-9]{0,18}')
