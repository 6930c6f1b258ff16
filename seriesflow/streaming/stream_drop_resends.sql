SELECT * EXCLUDE (source_url, remark)
FROM region_reports
WINDOW alike AS (
    PARTITION BY region_code, report_date,
        ncumul_conf, new_hosp, current_hosp, current_icu, current_vent, ncumul_deceased
    ORDER BY report_id
)
QUALIFY coalesce(received_at > lag(received_at) OVER alike + INTERVAL 24 HOURS, true)
