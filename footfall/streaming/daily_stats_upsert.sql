SELECT
    user_id,
    event_type,
    event_time::DATE AS stat_date,
    count(*) AS event_count,
    max(event_time) AS last_event_time,
    count(*) FILTER (processed_time < cut) AS previous_count,
    CASE previous_count WHEN 0 THEN 'inserted' WHEN event_count THEN 'unchanged' ELSE 'updated' END
        AS last_action
FROM (SELECT *, max(processed_time) OVER () - INTERVAL 24 HOUR AS cut FROM stored_events)
GROUP BY user_id, event_type, stat_date
