WITH
-- include: operators/payload_fields.sql
,
moves AS (
    SELECT user_id, field['product_id'] AS product_id, kind, event_time
    FROM payloads
    WHERE product_id IS NOT NULL AND event_time <= (SELECT max(processed_time) FROM stored_events)
)
SELECT
    user_id,
    product_id,
    count(*) AS open_additions,
    min(event_time) AS first_added_at,
    max(event_time) AS last_added_at
FROM moves a
WHERE kind = 'ADD_TO_CART' AND NOT EXISTS (
    SELECT 1 FROM moves p
    WHERE p.kind = 'PURCHASE' AND p.user_id = a.user_id AND p.product_id = a.product_id
        AND p.event_time >= a.event_time
)
GROUP BY user_id, product_id
HAVING last_added_at <= (SELECT max(processed_time) FROM stored_events) - INTERVAL 24 HOUR
