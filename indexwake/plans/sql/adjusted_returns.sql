WITH $study, $notices,
applying AS (
    SELECT event_id, action, ratio, cash,
           product(ratio) OVER (PARTITION BY event_id, action ORDER BY ex_date) AS shares
    FROM enriched
    JOIN notices ON symbol = ticker AND ex_date > entry_date::DATE AND ex_date <= exit_date::DATE
),
totals AS (
    SELECT event_id, action, product(ratio) AS factor, sum(cash * shares) AS paid
    FROM applying GROUP BY 1, 2
)
SELECT event_id, action, stock_return, coalesce(factor, 1) AS split_factor,
       coalesce(paid, 0) AS dividends,
       (exit_close * split_factor + dividends - entry_open) / entry_open AS adjusted_return
FROM enriched LEFT JOIN totals USING (event_id, action)
WHERE stock_return IS NOT NULL
