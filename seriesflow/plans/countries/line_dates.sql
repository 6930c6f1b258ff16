SELECT line_id, date_text,
    IF(regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}'),
        try_cast(date_text AS DATE), NULL) AS date,
    IF(regexp_full_match(date_text, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}'),
        try_strptime(date_text, '%d.%m.%Y')::DATE, NULL) AS dotted_date
FROM country_days
