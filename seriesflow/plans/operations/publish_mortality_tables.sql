WITH named AS MATERIALIZED {{named_fields}}, stored AS (
    SELECT 'weekly_mortality' AS table_name, file_id, line_no, date, headers, fields,
        ['Jahr', 'endend', 'Alter', 'AnzTF_HR'] AS declared, '.' AS null_token
    FROM {{weekly_mortality}} JOIN named USING (file_id, line_no)
    UNION ALL
    SELECT 'annual_mortality_rate', file_id, line_no, date, headers, fields,
        ['Jahr', 'Todesfälle - Total', 'Todesfälle je 1000 Einwohner'], '...'
    FROM {{annual_mortality_rate}} JOIN named USING (region_code, line_no)
    WHERE kind = 'annual_mortality' AND is_newest
    UNION ALL
    SELECT 'annual_population', file_id, line_no, date, headers, fields,
        ['Jahr', 'Geschlecht - Total'], ''
    FROM {{annual_population}} JOIN named USING (region_code, line_no)
    WHERE kind = 'annual_population' AND is_newest
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY file_id, line_no) - 1 AS row_index
    FROM stored
), cells AS (
    SELECT *, fields[list_position(headers, column_name)] AS cell
    FROM (SELECT *, unnest(list_distinct(headers)) AS column_name FROM numbered)
    WHERE column_name <> '' AND column_name NOT IN declared AND cell <> null_token
        AND cell NOT IN ('', 'n/a', 'N/A', '#N/A', 'NA', 'NaN', 'nan', 'NULL', 'null')
), typed AS (
    SELECT *, CASE
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]{1,18}')) OVER w THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) OVER w
            THEN 'double'
        ELSE 'string'
    END AS column_type
    FROM cells
    WINDOW w AS (PARTITION BY table_name, column_name)
)
SELECT table_name, row_index, file_id, line_no, date, column_name, column_type,
    IF(column_type = 'bigint', try_cast(cell AS BIGINT), NULL) AS bigint_value,
    IF(column_type = 'double', try_cast(cell AS DOUBLE), NULL) AS double_value,
    IF(column_type = 'string', cell, NULL) AS string_value
FROM typed
