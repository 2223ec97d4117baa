WITH
-- include: operators/payload_fields.sql
,
viewed AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (
        SELECT DISTINCT session_id, field['product_id'] AS product_id
        FROM payloads
        WHERE kind = 'PRODUCT_VIEW' AND session_id <> '' AND product_id IS NOT NULL
    )
)
SELECT
    a.product_id,
    row_number() OVER (
        PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id DESC
    )::INTEGER AS rank,
    b.product_id AS other_product_id,
    count(*) AS shared_sessions,
    count(*) / a.sessions AS confidence
FROM viewed a JOIN viewed b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.sessions, b.product_id
QUALIFY rank <= 10
