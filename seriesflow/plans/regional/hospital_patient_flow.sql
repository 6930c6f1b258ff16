WITH kept AS (
    SELECT * FROM region_reports
    WHERE region_code IS NOT NULL AND report_date IS NOT NULL AND current_hosp IS NOT NULL
    QUALIFY report_id = max(report_id) OVER (PARTITION BY region_code, report_date)
), days AS (
    SELECT today.*, eve.current_hosp AS opening,
        opening + today.new_hosp - today.current_hosp AS leaving
    FROM kept AS today
    JOIN kept AS eve
        ON eve.region_code = today.region_code AND eve.report_date = today.report_date - 1
    WHERE eve.current_hosp >= 0 AND today.new_hosp >= 0 AND today.current_hosp >= 0
)
SELECT region_code, date_trunc('month', report_date)::DATE AS month_start, count(*) AS n_days,
    sum(new_hosp)::BIGINT AS admissions, sum(leaving)::BIGINT AS departures,
    sum(opening)::BIGINT AS bed_days, count(*) FILTER (leaving < 0) AS n_inconsistent,
    IF(departures > 0, bed_days / departures, NULL) AS mean_stay
FROM days
GROUP BY region_code, month_start
