WITH RECURSIVE $inputs, $families,
-- Lower case sets the benchmark's own bars apart from those of any family.
subjects AS (
    SELECT event_id, action, ann_date, eff_date, a.ticker AS own_ticker,
           coalesce(family_symbol, a.ticker) AS ticker, 'benchmark' AS hedge_symbol
    FROM actions a LEFT JOIN families ON symbol = a.ticker
),
history AS (
    SELECT coalesce(family_symbol, symbol) AS symbol, bar_id, date, open, close
    FROM bars LEFT JOIN families USING (symbol)
    UNION ALL
    SELECT 'benchmark', bar_id, date, open, close FROM bars WHERE symbol = 'QQQ'
),
$pricing
SELECT event_id, action, own_ticker AS ticker, enriched.ticker AS family_symbol,
       entry_date, exit_date, stock_return, excess_return
FROM enriched
