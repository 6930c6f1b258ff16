WITH daily AS {{final_reports}}, cases AS (
    SELECT now.region_code, now.report_date, now.ncumul_conf - earlier.ncumul_conf AS cases,
        unnest(range(22))::INTEGER AS lag_days
    FROM daily AS now
    JOIN daily AS earlier
        ON earlier.region_code = now.region_code AND earlier.report_date = now.report_date - 1
)
SELECT cases.region_code, lag_days, count(*) AS n_pairs,
    IF(count(DISTINCT cases) > 1 AND count(DISTINCT new_hosp) > 1, corr(cases, new_hosp), NULL)
        AS correlation
FROM cases
JOIN daily
    ON daily.region_code = cases.region_code AND daily.report_date = cases.report_date + lag_days
WHERE cases IS NOT NULL AND new_hosp IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 30
