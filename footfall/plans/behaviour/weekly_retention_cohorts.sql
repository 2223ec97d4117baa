WITH activity AS (
    SELECT
        user_id,
        date_trunc('week', event_time)::DATE AS active_week,
        min(active_week) OVER (PARTITION BY user_id) AS cohort_week
    FROM stored_events
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM activity GROUP BY ALL)
SELECT
    cohort_week,
    ((active_week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT user_id) AS active_users,
    cohort_size,
    100 * active_users / cohort_size AS retained_pct
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_size
