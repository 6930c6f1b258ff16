WITH counts AS (
    SELECT region_code, age_band, endend, (published_on - endend)::INTEGER AS delay_days,
        max(anztf_hr) AS deaths
    FROM weekly_deaths
    WHERE endend IS NOT NULL AND age_band IS NOT NULL AND anztf_hr IS NOT NULL
    GROUP BY ALL
), latest AS (
    SELECT * FROM counts
    QUALIFY delay_days = max(delay_days) OVER (PARTITION BY region_code, age_band, endend)
), factors AS (
    SELECT age_band, counts.delay_days, sum(latest.deaths) / nullif(sum(counts.deaths), 0) AS factor
    FROM counts JOIN latest USING (region_code, age_band, endend)
    WHERE latest.delay_days >= 35
    GROUP BY ALL
)
SELECT latest.*, factor, deaths * factor AS nowcast
FROM latest LEFT JOIN factors USING (age_band, delay_days)
WHERE delay_days < 35
