WITH $study,
day_sums AS (
    SELECT classification, sum(gap) AS day_sum
    FROM (
        SELECT *, excess_return - avg(excess_return) OVER (PARTITION BY classification) AS gap
        FROM results
    )
    GROUP BY classification, ann_date::DATE
),
clusters AS (SELECT classification, count(*) AS g, sum(day_sum ** 2) AS s FROM day_sums GROUP BY 1)
SELECT classification, count(*) AS event_count, avg(excess_return) AS mean_excess_return,
       CASE WHEN count(DISTINCT excess_return) > 1
            THEN avg(excess_return) * sqrt(count(*)) / stddev_samp(excess_return) END AS t_stat,
       g AS cluster_count, sqrt(s * g / nullif(g - 1, 0)) / count(*) AS clustered_std_error,
       sum(sign(excess_return)) / sqrt(nullif(count(*) FILTER (excess_return <> 0), 0)) AS sign_z
FROM results JOIN clusters USING (classification)
GROUP BY classification, g, s
