-- The `a`, `div` and `/div` tags of every page. Of the character entities it knows `&amp;`.
WITH listed AS (
    SELECT page_id, url, regexp_extract_all(
        regexp_replace(html, '(?is)<!--.*?-->|<script\b.*?</script>', '', 'g'),
        '(?i)<(?:a|/?div)\b(?:"[^"]*"|''[^'']*''|[^>])*>'
    ) AS tags
    FROM portal_pages
), tags AS (
    SELECT page_id, url, unnest(tags) AS tag, generate_subscripts(tags, 1) AS tag_no FROM listed
)
SELECT page_id, url, tag_no, lower(regexp_extract(tag, '<(/?\w+)', 1)) AS element,
    trim(regexp_replace(
        regexp_extract(tag, '(?i)\sclass\s*=\s*["'']([^"'']*)', 1), '\s+', ' ', 'g'
    )) AS classes,
    replace(trim(
        regexp_extract_all(tag, '(?i)\shref\s*=\s*("[^"]*"|''[^'']*''|[^\s>]*)', 1)[1], '"'' '
    ), '&amp;', '&') AS href
FROM tags
