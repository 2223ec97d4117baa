WITH judged AS (
    SELECT
        *,
        row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY msg_value) AS sends,
        logged_at <= lag(logged_at) OVER in_order + INTERVAL 10 MINUTE AS is_retry
    FROM (SELECT DISTINCT * FROM topic_records WHERE msg_value IS NOT NULL)
    WINDOW in_order AS (PARTITION BY msg_value ORDER BY logged_at, topic, partition_no, offset_no)
)
SELECT
    topic, partition_no, offset_no, logged_at, msg_value,
    lead(place, 1, sends + 1) OVER (PARTITION BY msg_value ORDER BY place) - place - 1 AS retries
FROM judged
WHERE is_retry IS NOT TRUE
