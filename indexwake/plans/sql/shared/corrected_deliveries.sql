delivered AS (
    SELECT bar_id, symbol, date, open, close FROM bars ANTI JOIN winners USING (symbol, date)
    UNION ALL
    SELECT bar_id, symbol, date, winners.open, winners.close
    FROM winners LEFT JOIN bars USING (symbol, date)
    WHERE NOT is_cancel
)
