WITH links AS (
    SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY tag_no))::INTEGER AS link_no,
        href,
        CASE WHEN regexp_matches(href, '^https?://') THEN href
            WHEN href LIKE '//%' THEN split_part(url, ':', 1) || ':' || href
            WHEN href LIKE '/%' THEN regexp_extract(url, '^[^/]*//[^/]*') || href
        END AS absolute_url
    FROM {{page_tags}}
    WHERE element = 'a' AND href IS NOT NULL
), fetched AS (
    SELECT url FROM portal_pages UNION SELECT url FROM landed_files
)
SELECT links.*, url IS NOT NULL AS is_fetched FROM links LEFT JOIN fetched ON url = absolute_url
