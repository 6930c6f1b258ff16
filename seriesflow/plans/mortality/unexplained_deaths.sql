WITH bands AS {{excess_mortality}}, weeks AS (
    SELECT region_code, endend, IF(count(excess) = n_bands, sum(excess), NULL) AS excess
    FROM bands
    JOIN (SELECT region_code, count(DISTINCT age_band) AS n_bands FROM bands GROUP BY ALL)
        USING (region_code)
    GROUP BY region_code, endend, n_bands
), totals AS (
    SELECT region_code, report_date + ahead::INTEGER AS endend,
        last(ncumul_deceased ORDER BY report_date, report_id) AS total
    FROM region_reports, range(7) AS steps (ahead)
    WHERE ncumul_deceased IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT region_code, endend, excess, total - earlier AS reported,
        excess - reported AS unexplained
    FROM weeks
    LEFT JOIN totals USING (region_code, endend)
    LEFT JOIN (SELECT region_code, endend + 7 AS endend, total AS earlier FROM totals)
        USING (region_code, endend)
)
SELECT *, count(unexplained) OVER so_far AS n_weeks,
    (sum(reported) FILTER (unexplained IS NOT NULL) OVER so_far)::BIGINT AS total_reported,
    sum(unexplained) OVER so_far AS total_unexplained
FROM compared
WINDOW so_far AS (PARTITION BY region_code ORDER BY endend)
