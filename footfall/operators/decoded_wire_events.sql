-- Fragment: `decoded` has the rows of `messages`, whose column `wire` holds one wire event.
decoded AS (
    SELECT
        *,
        well_formed AND NOT (blank_user OR blank_type OR blank_source) AS acceptable
    FROM (
        SELECT
            *,
            doc ->> '$.userId' AS user_id,
            doc ->> '$.eventType' AS event_type,
            doc ->> '$.source' AS source,
            CASE WHEN regexp_full_match(
                doc ->> '$.eventTime',
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?Z?'
            ) THEN try_cast(rtrim(doc ->> '$.eventTime', 'Z') AS TIMESTAMP) END AS sent_time,
            doc ->> '$.eventData' AS event_data,
            doc ->> '$.sessionId' AS session_id,
            doc ->> '$.deviceInfo' AS device_info,
            doc ->> '$.ipAddress' AS ip_address,
            NOT coalesce(regexp_matches(user_id, '[^\x00-\x20]'), false) AS blank_user,
            NOT coalesce(regexp_matches(event_type, '[^\x00-\x20]'), false) AS blank_type,
            NOT coalesce(regexp_matches(source, '[^\x00-\x20]'), false) AS blank_source,
            coalesce(json_type(doc) = 'OBJECT', false)
            AND NOT list_has_any(
                [
                    json_type(doc, '$.userId'), json_type(doc, '$.eventType'),
                    json_type(doc, '$.source'), json_type(doc, '$.sessionId'),
                    json_type(doc, '$.deviceInfo'), json_type(doc, '$.ipAddress')
                ],
                ['OBJECT', 'ARRAY']
            )
            AND ((doc ->> '$.eventTime') IS NULL OR sent_time IS NOT NULL)
            AND coalesce(json_type(doc, '$.eventData'), 'NULL') IN ('NULL', 'OBJECT') AS well_formed
        FROM (SELECT *, CASE WHEN json_valid(wire) THEN wire END AS doc FROM messages)
    )
)
