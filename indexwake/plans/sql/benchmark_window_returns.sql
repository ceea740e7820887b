WITH $study
SELECT ann_date, eff_date, action_count,
       entry_date AS hedge_entry_date, exit_date AS hedge_exit_date,
       entry_open AS hedge_entry_open, exit_close AS hedge_exit_close, gain AS hedge_return
FROM (SELECT ann_date, eff_date, count(*) AS action_count FROM actions GROUP BY 1, 2)
LEFT JOIN (FROM quotes WHERE symbol = 'QQQ') USING (ann_date, eff_date)
