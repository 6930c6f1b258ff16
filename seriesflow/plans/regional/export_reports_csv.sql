SELECT report_id, coalesce(strftime(report_date, '%Y-%m'), 'unknown') AS report_month,
    region_code, report_date, ncumul_conf, new_hosp, current_hosp, current_icu, current_vent, remark
FROM region_reports
