WITH $study
SELECT ['label', 'type', 'action', 'total'][grouping(event_type, action) + 1] AS level,
       event_type, action, count(*) AS action_count, $measures
FROM enriched GROUP BY CUBE (event_type, action)
