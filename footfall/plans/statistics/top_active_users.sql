SELECT
    row_number() OVER (ORDER BY event_count DESC, user_id DESC)::INTEGER AS rank,
    user_id,
    event_count,
    -- include: functions/activity_level.sql
    AS level
FROM (SELECT user_id, count(*) AS event_count FROM stored_events GROUP BY user_id)
QUALIFY rank <= 20
