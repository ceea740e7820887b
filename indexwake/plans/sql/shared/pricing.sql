-- Prices the rows of subjects, each against its hedge_symbol, with the bars in history.
quotes AS (
    SELECT w.symbol, w.ann_date, w.eff_date,
           min(b.date) AS entry_date, max(b.date) AS exit_date, count(*) AS bar_count,
           first(b.bar_id ORDER BY b.date, b.bar_id) AS entry_bar,
           first(b.open ORDER BY b.date, b.bar_id) AS entry_open,
           first(b.close ORDER BY b.date, b.bar_id) AS entry_close,
           first(b.bar_id ORDER BY b.date DESC, b.bar_id) AS exit_bar,
           first(b.close ORDER BY b.date DESC, b.bar_id) AS exit_close,
           (nullif(exit_close, 0) - entry_open) / nullif(entry_open, 0) AS gain
    FROM (
        SELECT ticker AS symbol, ann_date, eff_date FROM subjects
        UNION SELECT hedge_symbol, ann_date, eff_date FROM subjects
    ) w
    JOIN history b ON b.symbol = w.symbol AND b.date > w.ann_date AND b.date <= w.eff_date
    GROUP BY w.symbol, w.ann_date, w.eff_date
),
hedged AS (
    SELECT a.*, s.entry_date, s.exit_date, s.entry_open, s.exit_close,
           h.entry_open AS hedge_entry_open, h.exit_close AS hedge_exit_close,
           s.bar_count AS holding_period_trading_days,
           s.gain AS stock_return, h.gain AS hedge_return, s.gain - h.gain AS excess_return,
           (s.entry_close - s.entry_open) / nullif(s.entry_open, 0) AS first_day_return
    FROM subjects a
    LEFT JOIN quotes s
        ON s.symbol = a.ticker AND s.ann_date = a.ann_date AND s.eff_date = a.eff_date
    LEFT JOIN quotes h
        ON h.symbol = a.hedge_symbol AND h.ann_date = s.ann_date AND h.eff_date = s.eff_date
),
enriched AS (SELECT * EXCLUDE (hedge_symbol) FROM hedged),
results AS (SELECT * FROM enriched WHERE excess_return IS NOT NULL)
