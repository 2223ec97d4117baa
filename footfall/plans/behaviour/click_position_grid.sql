WITH
-- include: operators/payload_fields.sql
SELECT *, 100 * click_count / sum(click_count) OVER (PARTITION BY element) AS share_pct
FROM (
    SELECT
        field['element'] AS element,
        floor(split_part(field['position'], ',', 1)::INTEGER / 50)::INTEGER AS cell_x,
        floor(split_part(field['position'], ',', 2)::INTEGER / 50)::INTEGER AS cell_y,
        count(*) AS click_count,
        count(DISTINCT user_id) AS user_count
    FROM payloads
    WHERE kind IN ('CLICK', 'BUTTON_CLICK', 'LINK_CLICK')
        AND field['element'] IS NOT NULL
        AND regexp_full_match(field['position'], '-?\d{1,6},-?\d{1,6}')
    GROUP BY ALL
)
