WITH weekly AS {{weekly_cases}}
SELECT now.*,
    IF(now.new_cases > 0 AND earlier.new_cases > 0, now.new_cases / earlier.new_cases, NULL)
        AS growth_factor,
    7 * ln(2) / ln(nullif(growth_factor, 1)) AS doubling_days
FROM weekly AS now
LEFT JOIN weekly AS earlier
    ON earlier.region_code = now.region_code AND earlier.week_start = now.week_start - 7
