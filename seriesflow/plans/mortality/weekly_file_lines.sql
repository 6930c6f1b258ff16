WITH picked AS (
    SELECT file_id, region_code, line_no, fields[list_position(headers, 'Jahr')] AS jahr,
        fields[list_position(headers, 'endend')] AS endend,
        fields[list_position(headers, 'Alter')] AS band,
        fields[list_position(headers, 'AnzTF_HR')] AS deaths
    FROM {{named_fields}}
    WHERE kind = 'weekly_mortality'
)
SELECT file_id, region_code, line_no, try_cast(jahr AS INTEGER) AS kj,
    try_strptime(endend, '%d.%m.%Y')::DATE AS date, nullif(band, '') AS age,
    try_cast(nullif(deaths, '.') AS DOUBLE) AS anztf_hr
FROM picked
WHERE regexp_full_match(jahr, '[0-9]{4}') AND band IS NOT NULL AND date IS NOT NULL
    AND regexp_full_match(endend, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
    AND regexp_full_match(deaths, '|\.|-?[0-9]+(\.[0-9]+)?')
