SELECT
    id,
    overall // 20 AS page_no,
    (overall % 20 + 1)::INTEGER AS row_pos,
    within_type // 20 AS type_page_no,
    (within_type % 20 + 1)::INTEGER AS type_row_pos,
    user_id, event_type, event_time
FROM (
    SELECT
        *,
        row_number() OVER (ORDER BY event_time DESC, id DESC) - 1 AS overall,
        row_number() OVER (PARTITION BY event_type ORDER BY event_time DESC, id DESC) - 1 AS within_type
    FROM stored_events
)
