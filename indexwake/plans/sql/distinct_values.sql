WITH $inputs
SELECT field, row_number() OVER (PARTITION BY field ORDER BY value NULLS LAST) AS position, value
FROM (
    SELECT 'ticker' AS field, ticker AS value FROM actions
    UNION SELECT 'raw_event_type', raw_type FROM events
    UNION SELECT 'bar_symbol', symbol FROM bars
)
