WITH changes AS (
    SELECT region_code, report_date, ncumul_conf - lag(ncumul_conf) OVER w AS new_conf
    FROM {{case_readings}}
    WINDOW w AS (PARTITION BY region_code ORDER BY report_date)
), compared AS (
    SELECT *, IF(count(new_conf) OVER w = 15, quantile_disc(new_conf, 0.5) OVER w, NULL) AS usual
    FROM changes
    WINDOW w AS (
        PARTITION BY region_code ORDER BY report_date ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, IF(new_conf < 0, 'drop', 'spike') AS flag
FROM compared
WHERE new_conf < 0 OR (new_conf > 50 AND new_conf > 5 * usual)
