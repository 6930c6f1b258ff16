WITH readings AS {{case_readings}}
SELECT now.region_code, now.report_date,
    now.ncumul_conf - one.ncumul_conf AS cases_7d,
    now.ncumul_conf - two.ncumul_conf AS cases_14d,
    cases_7d * 100 / nullif(population_k, 0) AS incidence_7d,
    cases_14d * 100 / nullif(population_k, 0) AS incidence_14d
FROM readings AS now
ASOF LEFT JOIN readings AS one
    ON one.region_code = now.region_code AND now.report_date - 7 >= one.report_date
ASOF LEFT JOIN readings AS two
    ON two.region_code = now.region_code AND now.report_date - 14 >= two.report_date
LEFT JOIN regions ON regions.region_code = now.region_code
