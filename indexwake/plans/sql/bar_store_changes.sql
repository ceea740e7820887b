WITH $inputs, $corrections,
counts AS (SELECT symbol, date, count(*) AS bar_rows FROM bars GROUP BY ALL),
compared AS (
    SELECT symbol, date, is_cancel,
           b.open AS old_open, b.close AS old_close, b.volume::DOUBLE AS old_volume,
           bar_rows AS old_bar_rows,
           if(is_cancel, NULL, w.open) AS new_open, if(is_cancel, NULL, w.close) AS new_close,
           if(is_cancel, NULL, try_cast(trunc(w.volume) AS BIGINT))::DOUBLE AS new_volume,
           if(is_cancel, NULL, coalesce(bar_rows, 1)) AS new_bar_rows
    FROM winners w
    LEFT JOIN first_bars b USING (symbol, date)
    LEFT JOIN counts USING (symbol, date)
)
SELECT symbol, date,
       CASE WHEN is_cancel THEN 'removed' WHEN old_bar_rows IS NULL THEN 'inserted'
            ELSE 'restated' END AS change,
       * EXCLUDE (symbol, date, is_cancel)
FROM compared
WHERE (old_open, old_close, old_volume, old_bar_rows)
      IS DISTINCT FROM (new_open, new_close, new_volume, new_bar_rows)
