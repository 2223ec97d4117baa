WITH
-- include: operators/decoded_records.sql
,
moves AS (
    SELECT
        id,
        max({'at': logged_at, 'topic': r.topic, 'partition': r.partition_no, 'offset': r.offset_no})
            AS target
    FROM stored_events e
    JOIN decoded r
        ON acceptable
        AND (e.user_id, e.event_type, e.source) = (r.user_id, r.event_type, r.source)
        AND e.session_id IS NOT DISTINCT FROM r.session_id
    WHERE logged_at <= processed_time AND event_time = coalesce(sent_time, event_time)
    GROUP BY id
    HAVING NOT bool_or(coalesce(
        e.topic = r.topic AND e.partition_no = r.partition_no AND e.offset_no = r.offset_no, false
    ))
),
corrected AS (
    SELECT
        id AS stored_id,
        if(target IS NULL, 'kept', 'moved') AS action,
        coalesce(target.topic, topic) AS topic,
        coalesce(target.partition, partition_no) AS partition_no,
        coalesce(target.offset, offset_no) AS offset_no,
        user_id, event_type, source, session_id, event_time, processed_time
    FROM stored_events LEFT JOIN moves USING (id)
)
SELECT * FROM corrected
UNION ALL
SELECT
    NULL, 'restored', topic, partition_no, offset_no,
    user_id, event_type, source, session_id, coalesce(sent_time, logged_at), logged_at
FROM decoded ANTI JOIN corrected USING (topic, partition_no, offset_no)
WHERE acceptable AND logged_at <= (SELECT max(processed_time) FROM stored_events)
