CASE
    WHEN excess_return IS NULL THEN NULL
    WHEN count(excess_return) OVER (PARTITION BY classification) < 2 THEN NULL
    WHEN count(DISTINCT excess_return) OVER (PARTITION BY classification) = 1 THEN 0
    ELSE (excess_return - avg(excess_return) OVER (PARTITION BY classification))
         / stddev_samp(excess_return) OVER (PARTITION BY classification)
END
