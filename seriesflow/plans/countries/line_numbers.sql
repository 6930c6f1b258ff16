SELECT line_id, feed_id, row_number() OVER (ORDER BY line_id) - 1 AS row_index FROM country_days
