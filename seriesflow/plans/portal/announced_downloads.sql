SELECT download_url, count(*) AS n_notices,
    (SELECT max(file_id) FROM landed_files WHERE landed_files.url = download_url) AS file_id
FROM {{newest_download_links}}
WHERE download_url IS NOT NULL
GROUP BY download_url
