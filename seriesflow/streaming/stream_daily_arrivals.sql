WITH counts AS (
    SELECT region_code, received_at::DATE AS received_on, count(*) AS n_reports,
        count(*) FILTER (received_at::DATE - report_date > 2) AS n_late,
        max(report_date) AS latest_day
    FROM region_reports
    GROUP BY ALL
), clock AS (
    SELECT (max(received_at) - INTERVAL 1 HOUR)::DATE AS first_open_day FROM region_reports
), closed AS (
    SELECT region_code AS code,
        unnest(range(min(received_on), min(first_open_day), INTERVAL 1 DAY))::DATE AS day
    FROM counts, clock
    GROUP BY region_code
)
SELECT code AS region_code, day AS received_on, coalesce(n_reports, 0) AS n_reports,
    coalesce(n_late, 0) AS n_late, latest_day
FROM closed LEFT JOIN counts ON code IS NOT DISTINCT FROM region_code AND day = received_on
