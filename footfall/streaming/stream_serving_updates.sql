WITH counts AS (
    SELECT
        unnest([
            'stats:event_type_count',
            'stats:user_event_count',
            strftime(processed_time, 'stats:hourly:%Y-%m-%d-%H'),
            strftime(processed_time, 'stats:daily:%Y-%m-%d')
        ]) AS cache_key,
        unnest([event_type, user_id, event_type, event_type]) AS member,
        processed_time + unnest([NULL, NULL, INTERVAL 24 HOUR, INTERVAL 7 DAY]) AS expiry
    FROM stored_events
),
writes AS (
    SELECT
        *,
        row_number() OVER newest_first AS place,
        lag(processed_time, 1, processed_time) OVER newest_first
            <= processed_time + INTERVAL 24 HOUR AS survived
    FROM stored_events
    WINDOW newest_first AS (PARTITION BY user_id ORDER BY processed_time DESC, id DESC)
),
cache AS (
    SELECT
        cache_key, member, count(*) AS amount,
        max(max(expiry)) OVER (PARTITION BY cache_key) AS expires_at
    FROM counts
    GROUP BY cache_key, member
    UNION ALL
    SELECT
        'user:' || user_id || ':recent_events', id::VARCHAR, place,
        max(processed_time) OVER (PARTITION BY user_id) + INTERVAL 24 HOUR
    FROM writes
    WHERE place <= 100
    QUALIFY bool_and(survived) OVER (PARTITION BY user_id ORDER BY place)
)
SELECT *
FROM cache
WHERE expires_at IS NULL OR expires_at >= (SELECT max(processed_time) FROM stored_events)
