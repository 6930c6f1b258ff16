WITH regional AS (
    SELECT report_date, arg_max(new_hosp, report_id) AS admissions
    FROM region_reports
    WHERE region_code IS NOT NULL AND report_date IS NOT NULL AND new_hosp IS NOT NULL
    GROUP BY region_code, report_date
), overall AS (
    SELECT report_date, sum(admissions)::BIGINT AS new_hosp FROM regional GROUP BY ALL
)
SELECT *, CASE WHEN count(new_hosp) OVER w7 = 7 THEN avg(new_hosp) OVER w7 END AS new_hospfilt7d
FROM overall
WINDOW w7 AS (ORDER BY report_date ROWS 6 PRECEDING)
