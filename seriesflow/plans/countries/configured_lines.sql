SELECT * FROM country_days WHERE iso_code IN (SELECT alpha3 FROM countries WHERE of_interest)
