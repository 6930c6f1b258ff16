WITH repaired AS (
    SELECT report_id, region_code, report_date, ncumul_conf,
        min(ncumul_conf) OVER (PARTITION BY region_code ORDER BY report_date DESC, report_id DESC)
            AS repaired_conf
    FROM region_reports
    WHERE region_code IS NOT NULL AND report_date IS NOT NULL AND ncumul_conf IS NOT NULL
)
SELECT *,
    coalesce(repaired_conf - lag(repaired_conf) OVER w, 0) AS new_conf,
    greatest(lag(ncumul_conf) OVER w - ncumul_conf, 0) AS withdrawn
FROM repaired
WINDOW w AS (PARTITION BY region_code ORDER BY report_date, report_id)
