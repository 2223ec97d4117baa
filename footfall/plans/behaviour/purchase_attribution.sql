SELECT
    p.id AS purchase_id,
    p.user_id,
    p.event_time AS purchased_at,
    t.id AS touch_id,
    upper(t.event_type) AS touch_type,
    t.event_time AS touched_at
FROM stored_events p
LEFT JOIN stored_events t
    ON t.user_id = p.user_id
    AND upper(t.event_type) IN ('SEARCH', 'LINK_CLICK', 'NOTIFICATION_CLICKED')
    AND t.event_time < p.event_time
    AND t.event_time >= p.event_time - INTERVAL 24 HOUR
WHERE upper(p.event_type) = 'PURCHASE'
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY t.event_time DESC, t.id DESC) = 1
