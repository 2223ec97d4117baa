WITH judged AS (
    SELECT
        *,
        event_time >= lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
            + INTERVAL 30 MINUTE AS after_pause
    FROM stored_events
)
SELECT
    user_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS event_count,
    count(*) FILTER (upper(event_type) = 'PURCHASE') AS purchases
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM judged
)
GROUP BY user_id, visit
