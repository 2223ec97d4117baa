SELECT
    user_id,
    count(*) AS total_events,
    count(*) FILTER (processed_time::DATE = clock::DATE) AS today_events,
    min(event_time) AS first_seen,
    max(event_time) AS last_seen,
    last(event_type ORDER BY event_time, id) AS last_type,
    last(source ORDER BY event_time, id) AS last_source,
    last(session_id ORDER BY event_time, id) AS last_session
FROM (SELECT *, max(processed_time) OVER () AS clock FROM stored_events)
GROUP BY user_id
