SELECT feed_id, metric, countrycode, max(pos) AS pos FROM {{configured_locations}} GROUP BY ALL
