-- The last line of each feed, code and real date.
SELECT country_days.*, date
FROM country_days JOIN {{line_dates}} USING (line_id)
WHERE iso_code IS NOT NULL AND date IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY feed_id, iso_code, date)
