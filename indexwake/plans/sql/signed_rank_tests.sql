WITH $study,
ranked AS (
    SELECT *, (rank() OVER by_size + count(*) OVER by_size) / 2 AS mean_rank
    FROM results WHERE excess_return <> 0
    WINDOW by_size AS (PARTITION BY classification ORDER BY abs(excess_return))
)
SELECT classification, count(*) AS event_count,
       sum(IF(excess_return > 0, mean_rank, 0)) AS gain_rank_sum,
       sum(sign(excess_return) * mean_rank) / sqrt(sum(mean_rank ** 2)) AS signed_rank_z
FROM ranked GROUP BY 1
