WITH checks AS (
    SELECT DISTINCT date_trunc('hour', logged_at) + INTERVAL 1 HOUR AS check_time FROM topic_records
),
logged AS (
    SELECT check_time, topic, partition_no, min(offset_no) AS lowest, max(offset_no) + 1 AS end_offset
    FROM checks JOIN topic_records ON logged_at < check_time
    GROUP BY ALL
)
SELECT
    check_time, l.topic, l.partition_no, end_offset,
    last(next_offset ORDER BY committed_at, next_offset) AS committed_offset,
    greatest(end_offset - coalesce(committed_offset, lowest), 0) AS offset_lag
FROM logged l
LEFT JOIN offset_commits c
    ON c.topic = l.topic AND c.partition_no = l.partition_no AND committed_at < check_time
GROUP BY check_time, l.topic, l.partition_no, lowest, end_offset
