SELECT absolute_url, count(*) AS n_links
FROM {{extract_links}}
WHERE absolute_url IS NOT NULL
GROUP BY ALL
