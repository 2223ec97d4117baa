WITH gains AS (
    SELECT run_time, board, member, count(*) AS gain
    FROM (
        SELECT
            time_bucket(INTERVAL 5 MINUTE, processed_time) + INTERVAL 5 MINUTE AS run_time,
            unnest(['type', 'user']) AS board,
            unnest([event_type, user_id]) AS member
        FROM stored_events
    )
    GROUP BY ALL
),
totals AS (
    SELECT runs.run_time, board, member, sum(gain)::BIGINT AS event_count
    FROM (SELECT DISTINCT run_time FROM gains) runs JOIN gains ON gains.run_time <= runs.run_time
    GROUP BY ALL
)
SELECT
    run_time,
    board,
    row_number() OVER (
        PARTITION BY run_time, board ORDER BY event_count DESC, member DESC
    )::INTEGER AS rank,
    member,
    event_count,
    CASE board WHEN 'type' THEN
        -- include: functions/hot_level.sql
    ELSE
        -- include: functions/activity_level.sql
    END AS level
FROM totals
QUALIFY rank <= CASE board WHEN 'type' THEN 10 ELSE 20 END
