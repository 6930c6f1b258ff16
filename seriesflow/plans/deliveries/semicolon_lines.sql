-- Every line of every semicolon file. The last argument of `translate` is what Windows-1252
-- has at bytes 128 to 159, with `?` for the bytes that it leaves undefined.
WITH texts AS (
    SELECT file_id, kind, region_code, url,
        IF(kind = 'annual_population', ltrim(decode(payload, 'replace'), chr(65279)), translate(
            array_to_string(
                [chr(('0x' || byte)::INTEGER) FOR byte IN regexp_extract_all(hex(payload), '..')],
                ''
            ),
            array_to_string([chr(code::INTEGER) FOR code IN range(128, 160)], ''),
            '€?‚ƒ„…†‡ˆ‰Š‹Œ?Ž??‘’“”•–—˜™š›œ?žŸ'
        )) AS text
    FROM landed_files
    WHERE kind IN ('weekly_mortality', 'annual_mortality', 'annual_population')
), listed AS (
    SELECT * EXCLUDE (text), string_split_regex(text, '\r?\n') AS lines FROM texts
)
SELECT * EXCLUDE (lines), lines[1] AS header, unnest(lines) AS line,
    generate_subscripts(lines, 1) AS line_no
FROM listed
