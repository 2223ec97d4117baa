SELECT
    session_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    epoch_us(ended_at) - epoch_us(started_at) AS duration_us,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT event_type) AS distinct_types,
    first(event_type ORDER BY event_time, id) AS first_type,
    last(event_type ORDER BY event_time, id) AS last_type,
    last(user_id ORDER BY event_time, id) AS last_user,
    bool_or(upper(event_type) = 'PURCHASE') AS purchased
FROM stored_events
WHERE session_id <> ''
GROUP BY session_id
