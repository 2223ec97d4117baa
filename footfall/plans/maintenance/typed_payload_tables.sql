WITH
-- include: operators/payload_fields.sql
,
texts AS (
    SELECT
        *,
        CASE
            WHEN kind = 'PAGE_VIEW' THEN 'pageview'
            WHEN kind IN ('CLICK', 'BUTTON_CLICK', 'LINK_CLICK') THEN 'click'
            WHEN kind IN ('SEARCH', 'PURCHASE') THEN lower(kind)
            ELSE 'other'
        END AS family,
        CASE family
            WHEN 'pageview' THEN field['duration']
            WHEN 'click' THEN field['position']
            WHEN 'search' THEN field['results']
            WHEN 'purchase' THEN field['amount']
        END AS number,
        regexp_full_match(
            number,
            '-?\d{1,9}'
                || CASE family WHEN 'click' THEN ',-?\d{1,9}' WHEN 'purchase' THEN '(\.\d+)?' ELSE '' END
        ) AS fits
    FROM payloads
)
SELECT
    id, family, user_id, event_time,
    if(family = 'pageview', field['page'], NULL) AS page,
    if(family = 'pageview', field['referrer'], NULL) AS referrer,
    if(family = 'pageview' AND fits, number, NULL)::INTEGER AS duration,
    if(family = 'click', field['element'], NULL) AS element,
    if(family = 'click' AND fits, split_part(number, ',', 1), NULL)::INTEGER AS x,
    if(family = 'click' AND fits, split_part(number, ',', 2), NULL)::INTEGER AS y,
    if(family = 'search', field['query'], NULL) AS query,
    if(family = 'search' AND fits, number, NULL)::INTEGER AS results,
    if(family = 'purchase', field['product_id'], NULL) AS product_id,
    if(family = 'purchase' AND fits, number, NULL)::DECIMAL(12, 2) AS amount,
    if(family = 'other', field['action'], NULL) AS action,
    coalesce(NOT fits, false)::INTEGER AS bad_values
FROM texts
