WITH recent AS (
    SELECT user_id, event_type
    FROM stored_events
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY processed_time DESC, id DESC) <= 50
),
users AS (
    SELECT
        user_id,
        count(*) AS recent_events,
        count(DISTINCT event_type) AS distinct_types,
        recent_events + 10 * distinct_types AS event_count
    FROM recent
    GROUP BY user_id
)
SELECT
    user_id, event_type, count(*) AS type_count, recent_events, distinct_types,
    event_count::DOUBLE AS activity_score,
    -- include: functions/activity_level.sql
    AS activity_level
FROM recent JOIN users USING (user_id)
GROUP BY ALL
