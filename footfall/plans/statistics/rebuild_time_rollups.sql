WITH buckets AS (
    SELECT
        unnest(['hour', 'day']) AS grain,
        unnest([date_trunc('hour', event_time), date_trunc('day', event_time)]) AS bucket_start,
        event_type
    FROM stored_events
)
SELECT
    *,
    -- include: functions/hot_level.sql
    AS hot_level
FROM (SELECT *, count(*) AS event_count FROM buckets GROUP BY ALL)
