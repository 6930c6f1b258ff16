WITH series AS {{reported_series}}, changed AS (
    SELECT series.*, 1e6 / nullif(population, 0) AS rate, row_number() OVER w AS pos,
        coalesce(confirmed - lag(confirmed) OVER w, 0)::DOUBLE AS newconfirmed,
        coalesce(deaths - lag(deaths) OVER w, 0)::DOUBLE AS newdeaths,
        rate * newconfirmed AS newconfirmedperpop,
        rate * newdeaths AS newdeathsperpop
    FROM series
    JOIN countries USING (alpha2)
    LEFT JOIN {{population_dim}} AS sizes ON sizes.countrycode = alpha3
    WINDOW w AS (PARTITION BY feed_id, series.countrycode ORDER BY date)
)
SELECT feed_id, date, countrycode, confirmed, deaths,
    rate * confirmed AS confirmedperpop,
    newconfirmed,
    newconfirmedperpop,
    IF(pos >= 3, avg(newconfirmed) OVER w3, NULL) AS newconfirmedfilt3d,
    IF(pos >= 7, avg(newconfirmed) OVER w7, NULL) AS newconfirmedfilt7d,
    IF(pos >= 14, avg(newconfirmed) OVER w14, NULL) AS newconfirmedfilt14d,
    IF(pos >= 3, avg(newconfirmedperpop) OVER w3, NULL) AS newconfirmedperpopfilt3d,
    IF(pos >= 7, avg(newconfirmedperpop) OVER w7, NULL) AS newconfirmedperpopfilt7d,
    IF(pos >= 14, avg(newconfirmedperpop) OVER w14, NULL) AS newconfirmedperpopfilt14d,
    rate * deaths AS deathsperpop,
    newdeaths,
    newdeathsperpop,
    IF(pos >= 3, avg(newdeaths) OVER w3, NULL) AS newdeathsfilt3d,
    IF(pos >= 7, avg(newdeaths) OVER w7, NULL) AS newdeathsfilt7d,
    IF(pos >= 14, avg(newdeaths) OVER w14, NULL) AS newdeathsfilt14d,
    IF(pos >= 3, avg(newdeathsperpop) OVER w3, NULL) AS newdeathsperpopfilt3d,
    IF(pos >= 7, avg(newdeathsperpop) OVER w7, NULL) AS newdeathsperpopfilt7d,
    IF(pos >= 14, avg(newdeathsperpop) OVER w14, NULL) AS newdeathsperpopfilt14d
FROM changed
WINDOW w3 AS (PARTITION BY feed_id, countrycode ORDER BY date ROWS 2 PRECEDING),
    w7 AS (PARTITION BY feed_id, countrycode ORDER BY date ROWS 6 PRECEDING),
    w14 AS (PARTITION BY feed_id, countrycode ORDER BY date ROWS 13 PRECEDING)
