WITH spans AS (
    SELECT region_code, report_date, current_hosp,
        coalesce(lead(report_date) OVER w - report_date, 1) AS n_days,
        coalesce(lead(current_hosp) OVER w - current_hosp, 0) AS rise
    FROM {{hospital_readings}}
    WINDOW w AS (PARTITION BY region_code ORDER BY report_date)
), grid AS (
    SELECT region_code, report_date + step::INTEGER AS date, step = 0 AS is_reported,
        current_hosp + rise * step / n_days AS hosp
    FROM (SELECT *, unnest(range(n_days)) AS step FROM spans)
)
SELECT *, CASE WHEN count(hosp) OVER w7 = 7 THEN avg(hosp) OVER w7 END AS hosp_mean7
FROM grid
WINDOW w7 AS (PARTITION BY region_code ORDER BY date ROWS 6 PRECEDING)
