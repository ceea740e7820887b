WITH $study,
placed AS (
    SELECT *, 1 + 5 * (rank() OVER (PARTITION BY classification ORDER BY trade_est_mm) - 1)
                  // count(*) OVER (PARTITION BY classification) AS fifth
    FROM results WHERE trade_est_mm > 0
)
SELECT classification, fifth::INT AS quintile, count(*) AS event_count,
       min(trade_est_mm) AS min_trade_est_mm, max(trade_est_mm) AS max_trade_est_mm,
       avg(excess_return) AS mean_excess_return,
       sum(excess_return * trade_est_mm) / sum(trade_est_mm) AS weighted_excess_return,
       avg((excess_return > 0)::INT) AS win_rate
FROM placed GROUP BY 1, 2
