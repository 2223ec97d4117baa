SELECT
    user_id,
    event_count,
    row_number() OVER (ORDER BY event_count DESC, user_id DESC) AS rank,
    -- include: functions/activity_level.sql
    AS activity_level
FROM (SELECT user_id, count(*) AS event_count FROM stored_events GROUP BY user_id)
