WITH $study,
nights AS (
    SELECT symbol, date, lag(date) OVER series AS eve,
           (nullif(open, 0) - lag(close) OVER series) / nullif(lag(close) OVER series, 0) AS gap
    FROM first_bars WINDOW series AS (PARTITION BY symbol ORDER BY date)
)
SELECT event_id, action, eve AS last_close_date, entry_date, gap AS gap_return,
       gap - (nullif(m.open, 0) - n.close) / nullif(n.close, 0) AS excess_gap_return
FROM enriched
JOIN nights ON nights.symbol = ticker AND nights.date = entry_date AND eve IS NOT NULL
LEFT JOIN (FROM first_bars WHERE symbol = 'QQQ') m ON m.date = entry_date
LEFT JOIN (FROM first_bars WHERE symbol = 'QQQ') n ON n.date = eve
