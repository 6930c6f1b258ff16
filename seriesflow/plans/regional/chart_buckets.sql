SELECT region_code, date_trunc('week', report_date)::DATE AS week_start,
    first(current_hosp ORDER BY report_date, report_id) AS first_hosp,
    last(current_hosp ORDER BY report_date, report_id) AS last_hosp,
    min(current_hosp) AS min_hosp, max(current_hosp) AS max_hosp,
    first(report_date ORDER BY current_hosp DESC, report_date) AS max_date,
    count(*) AS n_reports
FROM region_reports
WHERE region_code IS NOT NULL AND report_date IS NOT NULL AND current_hosp IS NOT NULL
GROUP BY ALL
