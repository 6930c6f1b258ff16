WITH overall AS (
    SELECT date, sum(newtestednegative) AS negative, sum(newtestedpositive) AS positive,
        negative + positive AS total
    FROM {{delivered_outcome_counts}}
    GROUP BY date
)
SELECT date, negative AS newtestednegative, positive AS newtestedpositive, total AS newtested,
    CASE WHEN count(total) OVER w7 = 7 THEN avg(total) OVER w7 END AS newtestedfilt7d,
    CASE WHEN count(negative) OVER w7 = 7 THEN avg(negative) OVER w7 END AS newtestednegativefilt7d,
    CASE WHEN count(positive) OVER w7 = 7 THEN avg(positive) OVER w7 END AS newtestedpositivefilt7d
FROM overall
WINDOW w7 AS (ORDER BY date ROWS 6 PRECEDING)
