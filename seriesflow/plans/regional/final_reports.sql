SELECT region_code, report_date,
    ncumul_conf, new_hosp, current_hosp, current_icu, current_vent, ncumul_deceased
FROM region_reports
WHERE region_code IS NOT NULL AND report_date IS NOT NULL
QUALIFY report_id = max(report_id) OVER (PARTITION BY region_code, report_date)
