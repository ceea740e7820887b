WITH $study, $sessions,
anchored AS (
    SELECT classification, ticker, coalesce(number, 0) + 1 AS day_zero
    FROM results ASOF LEFT JOIN sessions ON ticker = symbol AND ann_date >= date
)
SELECT classification, (number - day_zero)::INT AS day_offset, count(*) AS event_count,
       avg(abnormal_return) AS mean_abnormal_return,
       sum(avg(abnormal_return)) OVER (PARTITION BY classification ORDER BY day_offset)
           AS cumulative_abnormal_return
FROM anchored JOIN daily ON symbol = ticker AND number - day_zero BETWEEN -10 AND 20
WHERE abnormal_return IS NOT NULL
GROUP BY 1, 2
