WITH timed AS (SELECT *, max(processed_time) OVER () AS clock FROM stored_events),
entries AS (
    SELECT 'top_types' AS section, event_type AS member FROM timed
    UNION ALL
    SELECT 'top_users', user_id FROM timed
    UNION ALL
    SELECT 'current_hour', event_type FROM timed WHERE processed_time >= date_trunc('hour', clock)
    UNION ALL
    SELECT 'today', event_type FROM timed WHERE processed_time >= date_trunc('day', clock)
),
report AS (
    SELECT
        section,
        member,
        row_number() OVER (PARTITION BY section ORDER BY count(*) DESC, member DESC)::INTEGER AS rank,
        count(*) AS amount
    FROM entries
    GROUP BY section, member
    QUALIFY rank <= CASE section WHEN 'top_users' THEN 20 ELSE 10 END
    UNION ALL
    SELECT
        'board_sizes',
        unnest(['types', 'users', 'snapshot']),
        NULL,
        unnest([type_count, user_count, least(type_count, 10)])
    FROM (
        SELECT count(DISTINCT event_type) AS type_count, count(DISTINCT user_id) AS user_count
        FROM stored_events
    )
)
SELECT *, (SELECT max(processed_time) FROM stored_events) AS report_time FROM report
