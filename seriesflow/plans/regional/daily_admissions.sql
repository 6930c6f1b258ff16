SELECT region_code, report_date, coalesce(new_hosp, 0) AS new_hosp,
    new_hosp IS NOT NULL AS is_reported
FROM {{final_reports}}
