WITH routed AS (
    SELECT
        topic,
        upper(event_type) AS routed_type,
        -- include: functions/standard_topic.sql
        AS standard_topic,
        -- include: functions/compact_topic.sql
        AS compact_topic
    FROM stored_events
    WHERE topic IS NOT NULL
)
SELECT
    *,
    CASE
        WHEN topic = standard_topic AND topic = compact_topic THEN 'both'
        WHEN topic = standard_topic THEN 'standard'
        WHEN topic = compact_topic THEN 'compact'
        ELSE 'neither'
    END AS agrees_with,
    count(*) AS event_count
FROM routed
GROUP BY ALL
