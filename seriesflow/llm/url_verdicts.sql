WITH parts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), sites (verdict, domain, prefix) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), blocked (word) AS (
    VALUES ('ads'), ('adult'), ('casino'), ('porn'), ('spam')
), fits AS (
    SELECT row_no, domain || prefix AS rule, verdict, '||' || domain || prefix AS pattern
    FROM parts JOIN sites ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    UNION ALL
    SELECT row_no, NULL, 'block', '||' || word || '^'
    FROM parts JOIN blocked ON regexp_matches('.' || host || '/', '\.' || word || '[^a-z0-9]')
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict, pattern
FROM parts LEFT JOIN fits USING (row_no)
QUALIFY row_number() OVER (
    PARTITION BY row_no ORDER BY length(rule) DESC NULLS LAST, pattern DESC
) = 1
