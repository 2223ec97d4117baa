WITH
-- include: operators/decoded_requests.sql
SELECT
    request_id,
    event_pos,
    CASE
        WHEN endpoint IN ('/collect', '/collect/batch')
            AND upper(event_type) IN ('PURCHASE', 'CHECKOUT', 'LOGIN_FAILURE')
        THEN 'confirmed'
        ELSE 'ordinary'
    END AS lane,
    user_id,
    event_type,
    coalesce(sent_time, received_at) AS event_time
FROM decoded
WHERE acceptable
