WITH reported AS {{case_readings}}, calendar AS (
    SELECT region_code,
        unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE AS date
    FROM reported
    GROUP BY region_code
), readings AS (
    SELECT calendar.region_code, date, ncumul_conf AS total
    FROM calendar
    ASOF JOIN reported ON calendar.region_code = reported.region_code AND date >= report_date
), changes AS (
    SELECT region_code, date, total - yesterday AS cases, closing - opening AS whole_week
    FROM readings
    JOIN (SELECT region_code, date + 1 AS date, total AS yesterday FROM readings)
        USING (region_code, date)
    JOIN (SELECT region_code, date + 4 AS date, total AS opening FROM readings)
        USING (region_code, date)
    JOIN (SELECT region_code, date - 3 AS date, total AS closing FROM readings)
        USING (region_code, date)
)
SELECT alpha2, isodow(date)::INTEGER AS weekday, count(*) AS n_days,
    sum(cases) / nullif(sum(whole_week) / 7, 0) AS factor
FROM changes JOIN regions USING (region_code)
WHERE alpha2 IS NOT NULL AND cases BETWEEN 0 AND whole_week
GROUP BY ALL
