WITH $study
SELECT count(*) AS event_count, avg(excess_return) AS mean_return,
       stddev_samp(excess_return) AS std_return, min(excess_return) AS min_return,
       quantile_cont(excess_return, 0.25) AS p25, quantile_cont(excess_return, 0.5) AS p50,
       quantile_cont(excess_return, 0.75) AS p75, max(excess_return) AS max_return
FROM results
