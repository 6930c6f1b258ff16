WITH marked AS (
    SELECT region_code, report_date, cases_7d,
        coalesce(cases_7d >= population_k, false) AS is_high,
        row_number() OVER (PARTITION BY region_code ORDER BY report_date) AS pos,
        report_date = max(report_date) OVER (PARTITION BY region_code) AS is_last
    FROM {{regional_incidence}} JOIN regions USING (region_code)
    WHERE population_k > 0
), high AS (
    SELECT *, pos - row_number() OVER (PARTITION BY region_code ORDER BY pos) AS wave
    FROM marked
    WHERE is_high
)
SELECT region_code, min(report_date) AS start_date, max(report_date) AS end_date,
    count(*) AS n_reports, max(cases_7d) AS peak_cases,
    first(report_date ORDER BY cases_7d DESC, report_date) AS peak_date,
    bool_or(is_last) AS is_ongoing
FROM high
GROUP BY region_code, wave
