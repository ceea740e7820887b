WITH $inputs, $feed
SELECT field, raw_value, count(*) AS row_count
FROM (
    SELECT 'event_type' AS field, event_type AS raw_value
    FROM labelled_feed WHERE kind NOT IN ('adhoc', 'annual')
    UNION ALL
    SELECT 'action', action_text FROM labelled_feed WHERE action NOT IN ('add', 'del')
)
WHERE raw_value IS NOT NULL
GROUP BY 1, 2
