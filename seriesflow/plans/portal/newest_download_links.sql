WITH editions AS {{editions}}
SELECT outdated.url, outdated.next_url, newer.download_url
FROM editions AS outdated LEFT JOIN editions AS newer ON newer.url = outdated.next_url
WHERE outdated.next_url IS NOT NULL
