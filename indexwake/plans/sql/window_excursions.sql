WITH $study,
paths AS (
    SELECT event_id, action, entry_open, date, close,
           greatest(entry_open, max(close) OVER (PARTITION BY event_id, action ORDER BY date))
               AS peak
    FROM enriched JOIN first_bars ON symbol = ticker AND date BETWEEN entry_date AND exit_date
    WHERE entry_open > 0 AND close > 0
)
SELECT event_id, action, max((close - entry_open) / entry_open) AS best_return,
       min((close - entry_open) / entry_open) AS worst_return,
       first(date ORDER BY close, date) AS worst_date, max((peak - close) / peak) AS max_drawdown
FROM paths GROUP BY 1, 2
