WITH failed AS (
    SELECT DISTINCT ip_address, user_id, event_time
    FROM stored_events
    WHERE upper(event_type) = 'LOGIN_FAILURE' AND ip_address <> ''
)
SELECT
    ip_address,
    window_start,
    count(*) AS failures,
    count(DISTINCT user_id) AS user_count,
    min(event_time) AS first_failure,
    max(event_time) AS last_failure
FROM (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, event_time) - unnest([INTERVAL 0 MINUTE, INTERVAL 5 MINUTE])
            AS window_start
    FROM failed
)
GROUP BY ip_address, window_start
HAVING failures >= 5
