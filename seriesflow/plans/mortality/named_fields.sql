-- The stripped fields of each semicolon line that has as many as its header, and their names.
SELECT file_id, kind, region_code, line_no,
    [trim(name, ' "') FOR name IN string_split(header, ';')] AS headers,
    [trim(field, ' "') FOR field IN string_split(line, ';')] AS fields,
    region_code IS NOT NULL
        AND file_id IN (SELECT max(file_id) FROM landed_files GROUP BY kind, region_code)
        AS is_newest
FROM {{semicolon_lines}}
WHERE line_no > 1 AND len(string_split(line, ';')) = len(string_split(header, ';'))
