SELECT
    request_id,
    row_number() OVER (
        PARTITION BY request_id ORDER BY processed_time DESC, id DESC
    )::INTEGER AS row_pos,
    count(*) OVER (PARTITION BY request_id) AS matched_events,
    id, e.user_id, e.event_type, source, event_time, processed_time
FROM query_requests r JOIN stored_events e ON starts_with(e.user_id, r.user_id)
WHERE kind = 'user_prefix'
QUALIFY row_pos <= 3
