WITH writes AS (
    SELECT
        unnest(['type', 'user', 'hourly', 'daily']) AS board,
        unnest([
            'all', 'all', strftime(processed_time, '%Y-%m-%d-%H'), strftime(processed_time, '%Y-%m-%d')
        ]) AS bucket,
        unnest([event_type, user_id, event_type, event_type]) AS member,
        processed_time + unnest([NULL, NULL, INTERVAL 24 HOUR, INTERVAL 7 DAY]) AS expires_at
    FROM stored_events
)
SELECT board, bucket, member, count(*) AS event_count
FROM writes
GROUP BY board, bucket, member
QUALIFY bucket = 'all' OR max(max(expires_at)) OVER (PARTITION BY board, bucket)
    >= (SELECT max(processed_time) FROM stored_events)
