-- Fragment: `decoded` has one row per distinct log record, with its number of `deliveries`.
messages AS (SELECT *, msg_value AS wire, count(*) AS deliveries FROM topic_records GROUP BY ALL),
-- include: operators/decoded_wire_events.sql
