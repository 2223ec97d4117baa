SELECT
    row_number() OVER (ORDER BY event_count DESC, event_type DESC)::INTEGER AS rank,
    event_type,
    event_count,
    -- include: functions/hot_level.sql
    AS level
FROM (SELECT event_type, count(*) AS event_count FROM stored_events GROUP BY event_type)
QUALIFY rank <= 10
