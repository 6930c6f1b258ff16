SELECT region_code, report_date, report_id, min(received_at) OVER w AS first_received_at,
    ncumul_conf, new_hosp, current_hosp, current_icu, current_vent
FROM region_reports
WHERE region_code IS NOT NULL AND report_date IS NOT NULL
WINDOW w AS (PARTITION BY region_code, report_date)
QUALIFY report_id = max(report_id) OVER w
