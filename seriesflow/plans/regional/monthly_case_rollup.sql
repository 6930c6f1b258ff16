WITH changes AS (
    SELECT region_code, new_hosp, date_trunc('month', report_date)::DATE AS month_start,
        coalesce(alpha2, 'unknown') AS country, coalesce(continent, 'unknown') AS landmass,
        coalesce(ncumul_conf - lag(ncumul_conf) OVER w, 0) AS change
    FROM {{case_readings}}
    LEFT JOIN regions USING (region_code)
    LEFT JOIN countries USING (alpha2)
    WINDOW w AS (PARTITION BY region_code ORDER BY report_date)
)
SELECT month_start,
    CASE WHEN region_code IS NOT NULL THEN 'region' WHEN country IS NOT NULL THEN 'country'
        WHEN landmass IS NOT NULL THEN 'continent' ELSE 'all' END AS area_level,
    coalesce(region_code, country, landmass, 'all') AS area,
    sum(change)::BIGINT AS new_cases,
    sum(new_hosp)::BIGINT AS admissions,
    count(DISTINCT region_code) AS n_regions
FROM changes
GROUP BY month_start, GROUPING SETS ((region_code), (country), (landmass), ())
