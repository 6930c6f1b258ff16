SELECT mirror_host, window_start, count(*) AS n_responses,
    count(*) FILTER (status = 200) AS n_ok,
    count(*) FILTER (status IS NULL) AS n_timeouts,
    n_ok / n_responses AS availability
FROM (SELECT *, polled_at::DATE - unnest(range(7))::INTEGER AS window_start FROM tracker_responses)
GROUP BY mirror_host, window_start
