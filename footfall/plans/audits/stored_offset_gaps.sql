SELECT
    topic,
    partition_no,
    offset_no + 1 AS gap_start,
    lead(offset_no) OVER in_order - 1 AS gap_end,
    gap_end - offset_no AS missing_records,
    max(processed_time) AS before_time,
    lead(min(processed_time)) OVER in_order AS after_time
FROM stored_events
WHERE topic IS NOT NULL AND partition_no IS NOT NULL AND offset_no IS NOT NULL
GROUP BY topic, partition_no, offset_no
WINDOW in_order AS (PARTITION BY topic, partition_no ORDER BY offset_no)
QUALIFY missing_records > 0
