WITH $study
SELECT event_id, action, ticker,
       CASE WHEN eff_date <= ann_date THEN 'empty_period'
            WHEN born IS NULL THEN 'unknown_ticker'
            WHEN eff_date < born THEN 'before_first_bar'
            WHEN ann_date >= died THEN 'after_last_bar'
            WHEN entry_date IS NULL THEN 'no_bar_in_window'
            WHEN stock_return IS NULL THEN 'bad_stock_price'
            WHEN bar_count IS NULL THEN 'no_benchmark_bar'
            ELSE 'bad_benchmark_price' END AS reason
FROM enriched
LEFT JOIN (SELECT symbol AS ticker, min(date) AS born, max(date) AS died FROM bars GROUP BY 1)
    USING (ticker)
LEFT JOIN (SELECT ann_date, eff_date, bar_count FROM quotes WHERE symbol = 'QQQ')
    USING (ann_date, eff_date)
WHERE excess_return IS NULL
