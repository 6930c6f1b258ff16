SELECT row_number() OVER (ORDER BY report_date NULLS LAST, report_id) - 1 AS row_index,
    report_id, region_code, report_date
FROM region_reports
