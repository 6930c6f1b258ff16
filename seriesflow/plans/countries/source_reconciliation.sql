WITH tracker AS (
    SELECT * FROM {{reported_series}} WHERE confirmed IS NOT NULL
), wide AS (
    SELECT feed_id, iso_code AS countrycode, date, total_cases
    FROM {{daily_lines}}
    WHERE total_cases IS NOT NULL AND iso_code IN (SELECT alpha3 FROM countries WHERE of_interest)
), paired AS (
    SELECT *, abs(confirmed - total_cases) AS gap
    FROM tracker FULL JOIN wide USING (feed_id, countrycode, date)
)
SELECT feed_id, countrycode,
    count(*) FILTER (gap = 0) AS n_equal,
    count(*) FILTER (gap > 0) AS n_different,
    count(*) FILTER (total_cases IS NULL) AS n_tracker_only,
    count(*) FILTER (confirmed IS NULL) AS n_wide_only,
    max(gap) AS max_gap,
    first(date ORDER BY gap DESC, date) FILTER (gap IS NOT NULL) AS max_gap_date
FROM paired
GROUP BY ALL
