SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_index,
    line AS line_text, greatest(count(*) OVER (PARTITION BY file_id) - 1460, 0) AS lines_cut
FROM {{semicolon_lines}}
WHERE kind = 'weekly_mortality' AND line_no > 1 AND line <> ''
QUALIFY row_index < 1460
