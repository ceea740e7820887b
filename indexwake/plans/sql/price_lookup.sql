WITH $inputs
SELECT event_id, action, ticker, a.close AS ann_close, e.open AS eff_open, e.close AS eff_close
FROM actions
LEFT JOIN first_bars a ON a.symbol = ticker AND a.date = ann_date
LEFT JOIN first_bars e ON e.symbol = ticker AND e.date = eff_date
