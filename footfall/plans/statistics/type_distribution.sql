SELECT
    event_type, count(*) AS event_count, min(event_time) AS first_event, max(event_time) AS last_event
FROM stored_events
GROUP BY event_type
