CASE WHEN event_count >= 100 THEN 'HOT' WHEN event_count >= 50 THEN 'TRENDING' ELSE 'NORMAL' END
