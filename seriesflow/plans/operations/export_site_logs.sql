SELECT site_id, last_update_time, status FROM run_events
