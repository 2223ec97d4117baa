WITH published AS (
    -- include: streaming/collect_and_publish.sql
)
SELECT
    user_id, event_type, topic,
    count(*) AS event_count,
    min(event_time) AS first_event,
    max(event_time) AS last_event
FROM published
GROUP BY ALL
