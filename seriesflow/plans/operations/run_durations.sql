WITH runs AS (
    SELECT entry_id, site_id, last_update_time AS started_at,
        CASE lead(status) OVER w WHEN 'finished' THEN 'finished' WHEN 'started' THEN 'aborted'
            ELSE 'open' END AS outcome,
        date_diff('second', last_update_time, lead(last_update_time) OVER w) AS seconds
    FROM run_events
    WHERE status IN ('started', 'finished')
    WINDOW w AS (PARTITION BY site_id ORDER BY entry_id)
    QUALIFY status = 'started'
), streaks AS (
    SELECT *, count(*) FILTER (outcome = 'finished') OVER earlier AS streak
    FROM runs
    WINDOW earlier AS (
        PARTITION BY site_id ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT entry_id, site_id, started_at, outcome, IF(outcome = 'finished', seconds, NULL) AS seconds,
    row_number() OVER (PARTITION BY site_id, streak ORDER BY entry_id) - 1 AS aborted_before
FROM streaks
