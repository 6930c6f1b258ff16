WITH totals AS (
    SELECT region_code, date_trunc('week', report_date)::DATE AS week_start,
        last(ncumul_conf ORDER BY report_date, report_id) AS total
    FROM {{case_readings}}
    GROUP BY ALL
)
SELECT now.*, now.total - earlier.total AS new_cases
FROM totals AS now
LEFT JOIN totals AS earlier
    ON earlier.region_code = now.region_code AND earlier.week_start = now.week_start - 7
