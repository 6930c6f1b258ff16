SELECT region_code, regions.alpha2, alpha3
FROM regions LEFT JOIN countries ON countries.alpha2 = upper(regions.alpha2)
