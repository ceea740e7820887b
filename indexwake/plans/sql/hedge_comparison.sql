WITH $inputs,
funds AS (SELECT list_distinct(list_append(list(hedge_symbol), 'QQQ')) FROM sector_hedges),
subjects AS (SELECT *, unnest((FROM funds)) AS hedge_symbol FROM actions),
history AS (FROM bars),
$pricing
SELECT hedge_symbol, classification, count(*) AS event_count,
       avg(excess_return) AS mean_excess_return, stddev_samp(excess_return) AS std_excess_return,
       CASE WHEN count(DISTINCT stock_return) > 1
            THEN var_samp(excess_return) / var_samp(stock_return) END AS variance_ratio
FROM hedged WHERE excess_return IS NOT NULL
GROUP BY 1, 2
