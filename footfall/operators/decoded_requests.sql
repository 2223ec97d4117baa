-- Fragment: `bodies` has the distinct requests, and `decoded` one row per event in them.
bodies AS (
    SELECT
        *,
        CASE
            WHEN NOT json_valid(body) THEN NULL
            WHEN endpoint LIKE '%/batch' THEN
                CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
            WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
        END AS elements
    FROM (SELECT DISTINCT * FROM collect_requests)
),
messages AS (
    SELECT
        * EXCLUDE (body, elements),
        (generate_subscripts(elements, 1) - 1)::INTEGER AS event_pos,
        unnest(elements)::VARCHAR AS wire
    FROM bodies
),
-- include: operators/decoded_wire_events.sql
