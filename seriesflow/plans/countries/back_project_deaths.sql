WITH RECURSIVE changes AS (
    SELECT feed_id, iso_code, date, greatest(total_deaths - lag(total_deaths) OVER w, 0) AS change
    FROM {{daily_lines}}
    WHERE total_deaths IS NOT NULL
    WINDOW w AS (PARTITION BY feed_id, iso_code ORDER BY date)
), calendar AS (
    SELECT feed_id, iso_code,
        unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM changes
    GROUP BY feed_id, iso_code
), steps AS (
    SELECT feed_id, iso_code, date, coalesce(change, 0) AS reported, 1e0 AS estimated, 0 AS step
    FROM calendar LEFT JOIN changes USING (feed_id, iso_code, date)
    UNION ALL
    SELECT feed_id, iso_code, date, reported,
        estimated * avg(IF(fitted = 0, 0, reported / fitted)) OVER ahead, step + 1
    FROM (
        SELECT *, sum(estimated) OVER behind / 10 AS fitted
        FROM steps
        WHERE step < 10
        WINDOW behind AS (PARTITION BY feed_id, iso_code ORDER BY date ROWS 9 PRECEDING)
    )
    WINDOW ahead AS (
        PARTITION BY feed_id, iso_code ORDER BY date ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    )
)
SELECT * EXCLUDE (step) FROM steps WHERE step = 10
