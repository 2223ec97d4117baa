SELECT
    row_number() OVER (ORDER BY processed_time DESC, id DESC)::INTEGER AS row_pos,
    id, user_id, event_type, source, event_time, processed_time, topic, partition_no, offset_no
FROM stored_events
QUALIFY row_pos <= 20
