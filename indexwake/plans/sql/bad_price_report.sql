WITH $study,
legs AS (
    SELECT event_id, action, ann_date, eff_date, unnest([ticker, 'QQQ']) AS symbol
    FROM enriched WHERE entry_date IS NOT NULL
),
uses AS (
    SELECT DISTINCT event_id, action, unnest([entry_bar, exit_bar]) AS bar_id,
           unnest(['open', 'close']) AS field
    FROM legs JOIN quotes USING (symbol, ann_date, eff_date)
)
SELECT bar_id, field, symbol, date,
       CASE WHEN price IS NULL THEN 'missing' WHEN price = 0 THEN 'zero' ELSE 'negative' END
           AS problem,
       price, count(event_id) AS actions_affected
FROM (SELECT *, unnest(['open', 'close']) AS field, unnest([open, close]) AS price FROM bars)
LEFT JOIN uses USING (bar_id, field)
WHERE coalesce(price, 0) <= 0
GROUP BY ALL
