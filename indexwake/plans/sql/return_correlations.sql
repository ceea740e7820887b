WITH $study,
pairs AS (
    SELECT classification, excess_return AS y,
           unnest([
               'first_day_return', 'hedge_return', 'holding_period_trading_days', 'trade_est_mm'
           ]) AS variable,
           unnest([first_day_return, hedge_return, holding_period_trading_days, trade_est_mm]) AS x
    FROM results
),
ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS x_rank,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS y_rank
    FROM pairs WHERE x IS NOT NULL
    WINDOW by_x AS (PARTITION BY classification, variable ORDER BY x),
           by_y AS (PARTITION BY classification, variable ORDER BY y)
)
SELECT classification, variable, count(*) AS pair_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked GROUP BY 1, 2
