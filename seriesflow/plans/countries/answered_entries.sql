-- Every dated history entry of every successful response.
WITH entries AS (
    SELECT * EXCLUDE (history), unnest(map_keys(history)) AS day_text,
        unnest(map_values(history)) AS total
    FROM {{answered_elements}}
)
SELECT *, try_strptime(regexp_replace(day_text, '(..)$', '20\1'), '%m/%d/%Y')::DATE AS date
FROM entries
WHERE regexp_full_match(day_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') AND date IS NOT NULL
