count(excess_return) AS event_count,
avg(excess_return) AS mean_excess_return,
median(excess_return) AS median_excess_return,
avg((excess_return > 0)::INT) AS win_rate,
avg(holding_period_trading_days) FILTER (excess_return IS NOT NULL)
    AS avg_holding_period_trading_days,
avg(first_day_return) FILTER (excess_return IS NOT NULL) AS avg_first_day_return
