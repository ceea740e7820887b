sessions AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS number
    FROM first_bars WHERE close > 0
),
daily AS (
    SELECT s.symbol, s.number, s.date, p.date AS prev_date,
           (s.close - p.close) / p.close AS daily_return,
           (m.close - n.close) / n.close AS benchmark_return,
           daily_return - benchmark_return AS abnormal_return
    FROM sessions s
    JOIN sessions p ON p.symbol = s.symbol AND p.number = s.number - 1
    LEFT JOIN (FROM sessions WHERE symbol = 'QQQ') m ON m.date = s.date
    LEFT JOIN (FROM sessions WHERE symbol = 'QQQ') n ON n.date = p.date
)
