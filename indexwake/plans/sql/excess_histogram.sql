WITH $study
SELECT classification, floor(100 * excess_return)::BIGINT AS bin, count(*) AS event_count,
       sum(count(*)) OVER (PARTITION BY classification ORDER BY bin)
           / sum(count(*)) OVER (PARTITION BY classification) AS cumulative_share
FROM results GROUP BY 1, 2
