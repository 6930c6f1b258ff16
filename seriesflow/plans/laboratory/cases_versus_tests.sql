WITH cases AS (
    SELECT * FROM {{weekly_cases}} WHERE new_cases IS NOT NULL
), tests AS (
    SELECT region_code, date_trunc('week', date)::DATE AS week_start,
        sum(newtestedpositive) AS positives, count(*) AS n_days
    FROM {{delivered_outcome_counts}}
    WHERE newtestedpositive IS NOT NULL
    GROUP BY ALL
)
SELECT region_code, week_start, new_cases, positives, coalesce(n_days, 0) AS test_days,
    IF(n_days = 7 AND positives > 0, new_cases / positives, NULL) AS cases_per_positive
FROM cases FULL JOIN tests USING (region_code, week_start)
