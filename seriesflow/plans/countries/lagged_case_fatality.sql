WITH daily AS {{daily_lines}}
SELECT now.feed_id, now.iso_code, now.date, now.total_deaths, earlier.total_cases AS cases_before,
    IF(now.total_cases > 0, now.total_deaths / now.total_cases, NULL) AS crude_ratio,
    IF(cases_before > 0, now.total_deaths / cases_before, NULL) AS lagged_ratio
FROM daily AS now
LEFT JOIN daily AS earlier ON earlier.feed_id = now.feed_id AND earlier.iso_code = now.iso_code
    AND earlier.date = now.date - 14
WHERE now.total_deaths IS NOT NULL
