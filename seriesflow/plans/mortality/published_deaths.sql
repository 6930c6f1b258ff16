SELECT region_code, published_on, jahr AS iso_year, woche AS iso_week, endend AS week_end,
    age_band, anztf_hr AS deaths
FROM weekly_deaths
