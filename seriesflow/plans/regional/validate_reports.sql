WITH checked AS (
    SELECT *,
        CASE WHEN region_code IS NULL THEN 'no_region'
            WHEN region_code NOT IN (SELECT region_code FROM regions) THEN 'unknown_region'
            WHEN report_date IS NULL THEN 'no_date'
            WHEN report_date > received_at::DATE THEN 'future_date'
            WHEN ncumul_conf < 0 OR new_hosp < 0 OR current_hosp < 0 OR current_icu < 0
                OR current_vent < 0 OR ncumul_deceased < 0 THEN 'negative_count'
        END AS fault
    FROM region_reports
)
SELECT report_id, region_code, report_date,
    coalesce(fault, IF(report_id = max(report_id) OVER w, 'ok', 'superseded')) AS verdict
FROM checked
WINDOW w AS (PARTITION BY region_code, report_date, fault)
