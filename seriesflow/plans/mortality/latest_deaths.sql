SELECT region_code, age_band, endend, last(anztf_hr ORDER BY published_on, anztf_hr) AS deaths
FROM weekly_deaths
WHERE endend IS NOT NULL AND age_band IS NOT NULL AND anztf_hr IS NOT NULL
GROUP BY ALL
