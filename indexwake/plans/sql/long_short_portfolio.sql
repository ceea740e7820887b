WITH $study, $sessions,
book AS (
    SELECT date, count(*) FILTER (action = 'add') AS long_count,
           count(*) FILTER (action = 'del') AS short_count,
           avg(IF(action = 'add', abnormal_return, -abnormal_return)) AS portfolio_return,
           sum(portfolio_return) OVER (ORDER BY date) AS cumulative_return
    FROM enriched JOIN daily ON symbol = ticker AND date > entry_date AND date <= exit_date
    WHERE abnormal_return IS NOT NULL
    GROUP BY date
)
SELECT *, greatest(0, max(cumulative_return) OVER (ORDER BY date)) - cumulative_return AS drawdown
FROM book
