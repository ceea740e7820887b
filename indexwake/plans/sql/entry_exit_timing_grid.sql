WITH $study,
numbered AS (
    SELECT b.*, m.open AS market_open, m.close AS market_close,
           row_number() OVER (PARTITION BY b.symbol ORDER BY b.date) AS number
    FROM first_bars b LEFT JOIN (FROM first_bars WHERE symbol = 'QQQ') m ON m.date = b.date
),
choices AS (
    SELECT *, unnest([-2, -1, 0, 1, 2]) AS exit_shift
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS entry_delay FROM enriched)
),
trades AS MATERIALIZED (
    SELECT classification, entry_delay, exit_shift, b.date <= s.date AS is_ordered,
           (nullif(s.close, 0) - b.open) / nullif(b.open, 0)
               - (nullif(s.market_close, 0) - b.market_open) / nullif(b.market_open, 0) AS gain
    FROM choices
    LEFT JOIN numbered e ON e.symbol = ticker AND e.date = entry_date
    LEFT JOIN numbered x ON x.symbol = ticker AND x.date = exit_date
    LEFT JOIN numbered b ON b.symbol = ticker AND b.number = e.number + entry_delay
    LEFT JOIN numbered s ON s.symbol = ticker AND s.number = x.number + exit_shift
)
SELECT classification, entry_delay, exit_shift, count(*) AS event_count,
       avg(gain) AS mean_excess_return, avg((gain > 0)::INT) AS win_rate
FROM trades WHERE is_ordered AND gain IS NOT NULL
GROUP BY 1, 2, 3
