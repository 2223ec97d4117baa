WITH writes AS (
    SELECT
        *,
        row_number() OVER newest_first AS place,
        coalesce(lag(processed_time) OVER newest_first, max(processed_time) OVER ())
            <= processed_time + INTERVAL 24 HOUR AS survived
    FROM stored_events
    WINDOW newest_first AS (PARTITION BY user_id ORDER BY processed_time DESC, id DESC)
)
SELECT
    user_id, place::INTEGER AS list_pos,
    id, event_type, source, event_time, event_data, session_id, processed_time
FROM writes
WHERE place <= 100
QUALIFY bool_and(survived) OVER (PARTITION BY user_id ORDER BY place)
