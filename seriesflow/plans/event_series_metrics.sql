WITH readings AS (
    SELECT event_type, ts, event_id, IF(isfinite(value), value, NULL) AS reading
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id, reading) - 1 AS pos
    FROM readings
), anchored AS (
    SELECT *,
        max(IF(reading IS NULL, NULL, {'pos': pos, 'x': reading})) OVER behind AS reading_a,
        min(IF(reading IS NULL, NULL, {'pos': pos, 'x': reading})) OVER ahead AS reading_b
    FROM placed
    WINDOW behind AS (PARTITION BY event_type ORDER BY pos),
        ahead AS (PARTITION BY event_type ORDER BY pos DESC)
), complete AS (
    SELECT event_type, pos, event_id, reading,
        coalesce(reading::DOUBLE,
            reading_a.x + (reading_b.x - reading_a.x) * (pos - reading_a.pos)
                / (reading_b.pos - reading_a.pos),
            reading_a.x) AS filled
    FROM anchored
), changed AS (
    SELECT *,
        coalesce(filled - lag(filled) OVER (PARTITION BY event_type ORDER BY pos), 0) AS change
    FROM complete
)
SELECT *,
    CASE WHEN count(change) OVER w3 = 3 THEN avg(change) OVER w3 END AS change_mean3,
    CASE WHEN count(change) OVER w7 = 7 THEN avg(change) OVER w7 END AS change_mean7,
    CASE WHEN count(change) OVER w12 = 12 THEN avg(change) OVER w12 END AS change_mean12,
    CASE WHEN count(change) OVER w14 = 14 THEN avg(change) OVER w14 END AS change_mean14
FROM changed
WINDOW w3 AS (PARTITION BY event_type ORDER BY pos ROWS 2 PRECEDING),
    w7 AS (PARTITION BY event_type ORDER BY pos ROWS 6 PRECEDING),
    w12 AS (PARTITION BY event_type ORDER BY pos ROWS 11 PRECEDING),
    w14 AS (PARTITION BY event_type ORDER BY pos ROWS 13 PRECEDING)
