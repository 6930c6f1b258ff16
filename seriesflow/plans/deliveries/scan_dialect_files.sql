WITH fields AS (
    SELECT file_id, kind, line_no,
        generate_subscripts(string_split(line, ';'), 1)::INTEGER AS column_no,
        regexp_replace(trim(unnest(string_split(header, ';')), ' '), '^"(.*)"$', '\1') AS name,
        regexp_replace(trim(unnest(string_split(line, ';')), ' '), '^"(.*)"$', '\1') AS field
    FROM {{semicolon_lines}}
    WHERE line_no > 1 AND line <> ''
        AND len(string_split(line, ';')) = len(string_split(header, ';'))
)
SELECT file_id, line_no, column_no, name AS column_name,
    IF((kind, field) IN (('weekly_mortality', '.'), ('annual_mortality', '...')),
        NULL, nullif(field, '')) AS field_text
FROM fields
