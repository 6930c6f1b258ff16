WITH gaps AS (
    SELECT region_code, report_date + 1 AS gap_start,
        (SELECT max(report_date) FROM region_reports) AS horizon,
        lead(report_date) OVER (PARTITION BY region_code ORDER BY report_date) - 1 AS closed_on
    FROM {{hospital_readings}}
)
SELECT gaps.region_code, gap_start, coalesce(closed_on, horizon) AS gap_end,
    (gap_end - gap_start + 1)::INTEGER AS n_days, gap_end = horizon AS is_open,
    count(report_id) AS n_blank_reports
FROM gaps
LEFT JOIN region_reports AS blank ON blank.region_code = gaps.region_code
    AND blank.report_date BETWEEN gap_start AND coalesce(closed_on, horizon)
WHERE n_days >= 4
GROUP BY ALL
