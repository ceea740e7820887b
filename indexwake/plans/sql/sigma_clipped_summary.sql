WITH RECURSIVE $study,
clipped AS (
    SELECT classification, 0 AS step, list(excess_return) AS kept FROM results GROUP BY 1
    UNION ALL
    SELECT classification, step + 1, near
    FROM (
        SELECT *, list_filter(kept, lambda x: abs(x - mean) <= 3 * spread) AS near
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM clipped)
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(near) < len(kept)
)
SELECT classification, step AS rounds, len(kept) AS kept_count,
       max(len(kept)) OVER (PARTITION BY classification) - len(kept) AS removed_count,
       list_avg(kept) AS mean_excess_return, list_stddev_samp(kept) AS std_excess_return
FROM clipped QUALIFY step = max(step) OVER (PARTITION BY classification)
