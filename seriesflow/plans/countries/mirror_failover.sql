WITH tries AS (
    SELECT feed_id, polled_at, count(*) FILTER (status = 200) OVER w AS n_answers
    FROM tracker_responses
    WINDOW w AS (PARTITION BY feed_id, polled_at ORDER BY priority, response_id)
), polls AS (
    SELECT feed_id, polled_at, count(*) FILTER (n_answers = 0) AS failed_tries
    FROM tries
    GROUP BY ALL
), answers AS {{poll_answers}}
SELECT polls.feed_id, polls.polled_at,
    IF(answers.polled_at = polls.polled_at, answers.response_id, NULL) AS response_id,
    IF(answers.polled_at = polls.polled_at, answers.mirror_host, NULL) AS mirror_host,
    failed_tries,
    answers.response_id AS served_response_id,
    (epoch_us(polls.polled_at) - epoch_us(answers.polled_at)) // 1000000 AS stale_seconds
FROM polls
ASOF LEFT JOIN answers ON answers.feed_id = polls.feed_id AND polls.polled_at >= answers.polled_at
