-- The reports that describe a later day than all of their region's reports before them.
SELECT *
FROM region_reports
WHERE region_code IS NOT NULL AND report_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY region_code ORDER BY report_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY coalesce(report_date > max(report_date) OVER earlier, true)
