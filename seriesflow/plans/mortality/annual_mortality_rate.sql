WITH picked AS (
    SELECT region_code, line_no, fields[list_position(headers, 'Jahr')] AS jahr,
        fields[list_position(headers, 'Todesfälle - Total')] AS total,
        fields[list_position(headers, 'Todesfälle je 1000 Einwohner')] AS rate
    FROM {{named_fields}}
    WHERE kind = 'annual_mortality' AND is_newest
)
SELECT region_code, line_no, try_cast(jahr || '-01-01' AS DATE) AS date,
    try_cast(total AS BIGINT) AS deaths, try_cast(rate AS DOUBLE) AS deathsper1k
FROM picked
WHERE regexp_full_match(jahr, '[1-9][0-9]{3}')
    AND regexp_full_match(total, '|\.\.\.|[0-9]{1,18}')
    AND regexp_full_match(rate, '|\.\.\.|-?[0-9]+(\.[0-9]+)?')
