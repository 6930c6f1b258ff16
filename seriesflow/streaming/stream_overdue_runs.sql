WITH starts AS (
    SELECT entry_id, site_id, last_update_time AS started_at,
        last_update_time + INTERVAL 1 HOUR AS deadline
    FROM run_events
    WHERE status = 'started'
)
SELECT *
FROM starts
WHERE deadline + INTERVAL 1 HOUR < (SELECT max(last_update_time) FROM run_events)
    AND NOT EXISTS (
        SELECT 1 FROM run_events
        WHERE run_events.site_id = starts.site_id AND status = 'finished'
            AND last_update_time BETWEEN started_at AND deadline
    )
