WITH spans AS (
    SELECT region_code, report_date, report_date - lag(report_date) OVER w AS n_days,
        greatest(ncumul_conf - lag(ncumul_conf) OVER w, 0) AS rise
    FROM {{case_readings}}
    WINDOW w AS (PARTITION BY region_code ORDER BY report_date)
), daily AS (
    SELECT region_code, report_date - unnest(range(n_days))::INTEGER AS date, rise / n_days AS cases
    FROM spans
), densities AS (
    SELECT gap::INTEGER AS gap,
        pow(gap, pow(4.8 / 2.3, 2) - 1) * exp(-gap * 4.8 / pow(2.3, 2)) AS density
    FROM range(1, 15) AS gaps(gap)
), pressures AS (
    SELECT region_code, date + gap AS date, sum(cases * density) / sum(density) AS pressure
    FROM (SELECT *, unnest(range(1, 15))::INTEGER AS gap FROM daily) JOIN densities USING (gap)
    GROUP BY ALL
    HAVING count(*) = 14
)
SELECT region_code, date, sum(cases) OVER w AS cases_7d,
    (1 + cases_7d) / (0.2 + sum(pressure) OVER w) AS r_mean,
    sqrt(1 + cases_7d) / (0.2 + sum(pressure) OVER w) AS r_sd,
    round(cases_7d, 6) >= 12 AS is_reliable
FROM daily JOIN pressures USING (region_code, date)
WINDOW w AS (PARTITION BY region_code ORDER BY date ROWS 6 PRECEDING)
QUALIFY count(*) OVER w = 7
