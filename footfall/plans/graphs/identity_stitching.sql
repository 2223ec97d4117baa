WITH RECURSIVE members AS (
    SELECT DISTINCT user_id, session_id FROM stored_events WHERE session_id <> '' AND user_id <> 'guest'
),
links AS (
    SELECT DISTINCT a.user_id, b.user_id AS other FROM members a JOIN members b USING (session_id)
),
reach AS (
    SELECT DISTINCT user_id, user_id AS origin FROM stored_events
    UNION
    SELECT other, origin FROM reach JOIN links USING (user_id) WHERE origin < other
)
SELECT
    user_id,
    identity_id,
    count(*) OVER (PARTITION BY identity_id) AS identity_size,
    sum(event_count) OVER (PARTITION BY identity_id)::BIGINT AS identity_events
FROM (SELECT user_id, min(origin) AS identity_id FROM reach GROUP BY user_id)
JOIN (SELECT user_id, count(*) AS event_count FROM stored_events GROUP BY user_id) USING (user_id)
