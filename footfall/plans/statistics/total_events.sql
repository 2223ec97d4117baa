SELECT count(*) AS event_count FROM stored_events
