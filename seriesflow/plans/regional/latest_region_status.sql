WITH latest AS (
    SELECT region_code,
        last(ncumul_conf ORDER BY report_date, report_id) FILTER (ncumul_conf IS NOT NULL) AS conf,
        max(report_date) FILTER (ncumul_conf IS NOT NULL) AS conf_date,
        last(current_hosp ORDER BY report_date, report_id) FILTER (current_hosp IS NOT NULL)
            AS hosp,
        max(report_date) FILTER (current_hosp IS NOT NULL) AS hosp_date,
        last(current_icu ORDER BY report_date, report_id) FILTER (current_icu IS NOT NULL) AS icu,
        max(report_date) FILTER (current_icu IS NOT NULL) AS icu_date,
        max(report_date) AS last_date
    FROM region_reports
    WHERE report_date IS NOT NULL
    GROUP BY ALL
)
SELECT region_code, conf AS ncumul_conf, conf_date, hosp AS current_hosp, hosp_date,
    icu AS current_icu, icu_date, hosp * 100 / nullif(population_k, 0) AS hosp_per100k,
    ((SELECT max(report_date) FROM region_reports) - last_date)::INTEGER AS days_silent
FROM regions LEFT JOIN latest USING (region_code)
