WITH marked AS (
    SELECT *,
        [ncumul_conf, current_hosp, current_icu]
            IS DISTINCT FROM lag([ncumul_conf, current_hosp, current_icu]) OVER w AS opens
    FROM region_reports
    WHERE region_code IS NOT NULL AND report_date IS NOT NULL
    WINDOW w AS (PARTITION BY region_code, report_date ORDER BY report_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER w AS version_no
    FROM marked
    WINDOW w AS (PARTITION BY region_code, report_date ORDER BY report_id)
), versions AS (
    SELECT region_code, report_date, version_no, ncumul_conf, current_hosp, current_icu,
        arg_min(received_at, report_id) AS valid_from, count(*) AS n_reports
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (n_reports),
    lead(valid_from) OVER (PARTITION BY region_code, report_date ORDER BY version_no) AS valid_to,
    n_reports
FROM versions
