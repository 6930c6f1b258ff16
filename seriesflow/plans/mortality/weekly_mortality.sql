SELECT *,
    IF(age IS NOT NULL AND count(anztf_hr) OVER w = 12, avg(anztf_hr) OVER w, NULL) AS anztf_hrfilt
FROM {{weekly_file_lines}}
WHERE file_id IN (
    SELECT max(file_id)
    FROM landed_files
    WHERE kind = 'weekly_mortality' AND url IN (SELECT download_url FROM {{newest_download_links}})
    GROUP BY url
)
WINDOW w AS (PARTITION BY file_id, age ORDER BY date, line_no ROWS 11 PRECEDING)
