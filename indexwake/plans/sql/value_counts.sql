WITH $inputs
SELECT field, value, count(*) AS action_count,
       row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, value)::INT AS position
FROM (
    SELECT unnest(['action', 'event_type', 'classification']) AS field,
           unnest([action, event_type, classification]) AS value
    FROM actions
)
GROUP BY 1, 2
