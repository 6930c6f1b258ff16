SELECT feed_id, iso_code, measure, count(*) AS n_days, count(amount) AS n_values,
    min(date) FILTER (amount IS NOT NULL) AS first_date,
    max(date) FILTER (amount IS NOT NULL) AS last_date,
    arg_max(amount, date) FILTER (amount IS NOT NULL) AS latest_value
FROM {{daily_lines}}
UNPIVOT INCLUDE NULLS (amount FOR measure IN (
    total_cases, total_deaths, hosp_patients, icu_patients, new_tests, people_vaccinated
))
GROUP BY ALL
