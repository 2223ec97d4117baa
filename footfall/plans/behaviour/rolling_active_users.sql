WITH activity AS (
    SELECT DISTINCT
        user_id,
        event_time::DATE AS active_on,
        min(active_on) OVER (PARTITION BY user_id) AS first_date
    FROM stored_events
)
SELECT
    activity_date,
    count(DISTINCT user_id) FILTER (active_on = activity_date) AS users_1d,
    count(DISTINCT user_id) FILTER (active_on > activity_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d,
    count(DISTINCT user_id) FILTER (first_date = activity_date) AS new_users,
    100 * new_users / users_1d AS new_pct
FROM (SELECT DISTINCT active_on AS activity_date FROM activity)
JOIN activity ON active_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date
