WITH best AS (
    SELECT response_id
    FROM {{answered_documents}}
    WHERE json_type(document, '$.confirmed.locations') = 'ARRAY'
        AND json_type(document, '$.deaths.locations') = 'ARRAY'
    WINDOW w AS (PARTITION BY feed_id ORDER BY polled_at DESC, priority, response_id)
    QUALIFY row_number() OVER w = 1
)
SELECT feed_id, countrycode, date, confirmed, deaths, response_id
FROM {{answered_series}} JOIN best USING (response_id)
