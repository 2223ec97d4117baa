CASE
    WHEN event_count >= 1000 THEN 'VERY_HIGH'
    WHEN event_count >= 500 THEN 'HIGH'
    WHEN event_count >= 100 THEN 'MEDIUM'
    ELSE 'LOW'
END
