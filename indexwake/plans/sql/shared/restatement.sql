WITH $study, $corrections,
restated AS (
    WITH history AS (SELECT *, 0 AS bar_id FROM corrected_bars),
    $pricing
    FROM enriched
)
SELECT event_id, action, o.ticker,
       (o.entry_date, o.exit_date, o.entry_open, o.exit_close)
           IS DISTINCT FROM (n.entry_date, n.exit_date, n.entry_open, n.exit_close)
           AS stock_changed,
       (o.hedge_entry_open, o.hedge_exit_close)
           IS DISTINCT FROM (n.hedge_entry_open, n.hedge_exit_close) AS hedge_changed,
       o.excess_return AS old_excess_return, n.excess_return AS new_excess_return
FROM enriched o JOIN restated n USING (event_id, action)
WHERE stock_changed OR hedge_changed
