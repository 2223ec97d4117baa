SELECT
    event_type,
    row_number() OVER (PARTITION BY event_type ORDER BY event_time DESC, id DESC)::INTEGER AS row_pos,
    id, user_id, source, event_time, event_data, processed_time
FROM stored_events
QUALIFY row_pos <= 20
