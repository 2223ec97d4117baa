WITH sends AS (
    SELECT
        date_trunc('minute', finished_at) AS minute_start,
        event_type,
        count(*) - count(error_text) AS sent,
        count(error_text) AS failed
    FROM (SELECT DISTINCT * FROM send_receipts)
    GROUP BY ALL
)
SELECT
    minute_start,
    event_type,
    sum(sent) OVER (PARTITION BY event_type ORDER BY minute_start)::BIGINT AS type_sent,
    sum(sent) OVER (ORDER BY minute_start)::BIGINT AS total_sent,
    sum(failed) OVER (ORDER BY minute_start)::BIGINT AS total_failed,
    total_sent / (epoch(minute_start) + 60 - epoch(min(minute_start) OVER ())) AS events_per_second
FROM sends
