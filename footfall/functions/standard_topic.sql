CASE upper(event_type)
    WHEN 'PAGE_VIEW' THEN 'pageview'
    WHEN 'BUTTON_CLICK' THEN 'click'
    WHEN 'LINK_CLICK' THEN 'click'
    WHEN 'SEARCH' THEN 'search'
    WHEN 'PURCHASE' THEN 'purchase'
    ELSE 'other'
END
