WITH placed AS (
    SELECT *, current_hosp AS hosp,
        row_number() OVER (PARTITION BY region_code ORDER BY report_id) AS pos
    FROM {{accepted_reports}}
), anchored AS (
    SELECT *,
        max(IF(hosp IS NULL, NULL, {'pos': pos, 'x': hosp})) OVER behind AS hosp_a,
        min(IF(hosp IS NULL, NULL, {'pos': pos, 'x': hosp})) OVER ahead AS hosp_b
    FROM placed
    WINDOW behind AS (PARTITION BY region_code ORDER BY pos),
        ahead AS (PARTITION BY region_code ORDER BY pos DESC)
)
SELECT report_id, region_code, report_date, current_hosp,
    coalesce(hosp::DOUBLE,
        hosp_a.x + (hosp_b.x - hosp_a.x) * (pos - hosp_a.pos)
            / (hosp_b.pos - hosp_a.pos)) AS current_hospinterp
FROM anchored
WHERE hosp_a IS NULL OR hosp_b IS NOT NULL
