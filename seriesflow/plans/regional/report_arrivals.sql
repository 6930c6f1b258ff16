SELECT report_id, date_trunc('second', received_at) AS received_at,
    received_at::DATE AS received_on, (received_on - report_date)::INTEGER AS days_late
FROM region_reports
