WITH changes AS (
    SELECT report_id, region_code, report_date,
        coalesce(ncumul_conf - lag(ncumul_conf) OVER w, 0)::DOUBLE AS new_conf
    FROM {{accepted_reports}}
    WINDOW w AS (PARTITION BY region_code ORDER BY report_id)
)
SELECT changes.*,
    CASE WHEN count(new_conf) OVER w7 = 7 THEN avg(new_conf) OVER w7 END AS new_conffilt7d,
    new_conffilt7d * 100 / nullif(population_k, 0) AS new_confper100kfilt7d
FROM changes LEFT JOIN regions USING (region_code)
WINDOW w7 AS (PARTITION BY region_code ORDER BY report_id ROWS 6 PRECEDING)
