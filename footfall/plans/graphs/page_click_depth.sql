WITH RECURSIVE
-- include: operators/payload_fields.sql
,
moves AS (
    SELECT field['referrer'] AS referrer, field['page'] AS page, count(*) AS view_count
    FROM payloads
    WHERE kind = 'PAGE_VIEW' AND page IS NOT NULL
    GROUP BY ALL
),
reached (page, depth, via_page) USING KEY (page) AS (
    (SELECT page, 0, NULL::VARCHAR FROM moves GROUP BY page ORDER BY sum(view_count) DESC, page DESC LIMIT 1)
    UNION ALL
    SELECT m.page, r.depth + 1, min(r.page)
    FROM reached r JOIN moves m ON m.referrer = r.page
    WHERE m.page NOT IN (SELECT page FROM recurring.reached)
    GROUP BY m.page, r.depth
)
SELECT page, depth, via_page FROM (SELECT DISTINCT page FROM moves) LEFT JOIN reached USING (page)
