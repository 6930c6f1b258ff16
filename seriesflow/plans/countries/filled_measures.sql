WITH placed AS (
    SELECT feed_id, iso_code, date,
        hosp_patients AS hosp, icu_patients AS icu, people_vaccinated AS doses,
        row_number() OVER (PARTITION BY feed_id, iso_code ORDER BY date) AS pos
    FROM {{daily_lines}}
), anchored AS (
    SELECT *,
        max(IF(hosp IS NULL, NULL, {'pos': pos, 'x': hosp})) OVER behind AS hosp_a,
        min(IF(hosp IS NULL, NULL, {'pos': pos, 'x': hosp})) OVER ahead AS hosp_b,
        max(IF(icu IS NULL, NULL, {'pos': pos, 'x': icu})) OVER behind AS icu_a,
        min(IF(icu IS NULL, NULL, {'pos': pos, 'x': icu})) OVER ahead AS icu_b,
        max(IF(doses IS NULL, NULL, {'pos': pos, 'x': doses})) OVER behind AS doses_a,
        min(IF(doses IS NULL, NULL, {'pos': pos, 'x': doses})) OVER ahead AS doses_b
    FROM placed
    WINDOW behind AS (PARTITION BY feed_id, iso_code ORDER BY pos),
        ahead AS (PARTITION BY feed_id, iso_code ORDER BY pos DESC)
)
SELECT feed_id, iso_code, date,
    coalesce(hosp::DOUBLE,
        hosp_a.x + (hosp_b.x - hosp_a.x) * (pos - hosp_a.pos)
            / (hosp_b.pos - hosp_a.pos),
        hosp_a.x) AS hosp_patients,
    coalesce(icu::DOUBLE,
        icu_a.x + (icu_b.x - icu_a.x) * (pos - icu_a.pos)
            / (icu_b.pos - icu_a.pos),
        icu_a.x) AS icu_patients,
    coalesce(doses::DOUBLE,
        doses_a.x + (doses_b.x - doses_a.x) * (pos - doses_a.pos)
            / (doses_b.pos - doses_a.pos),
        doses_a.x) AS people_vaccinated
FROM anchored
