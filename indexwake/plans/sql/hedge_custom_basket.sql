WITH $study,
members AS (
    SELECT event_id, action, (nullif(x.close, 0) - e.open) / nullif(e.open, 0) AS gain
    FROM enriched
    JOIN first_bars e ON e.date = entry_date AND e.symbol IN ('QQQ', 'ZBROAD')
    JOIN first_bars x ON x.date = exit_date AND x.symbol = e.symbol
),
baskets AS (
    SELECT event_id, action, avg(gain) AS mean FROM members GROUP BY 1, 2 HAVING count(gain) = 2
)
SELECT event_id, action, entry_date, exit_date, stock_return, mean AS hedge_return,
       stock_return - mean AS excess_return
FROM enriched LEFT JOIN baskets USING (event_id, action)
