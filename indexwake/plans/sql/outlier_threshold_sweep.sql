WITH $study,
scored AS (SELECT classification, excess_return, abs(coalesce($z_score, 0)) AS score FROM results)
SELECT classification, threshold, count(*) FILTER (score > threshold) AS outlier_count,
       count(*) FILTER (score <= threshold) AS kept_count,
       avg(excess_return) FILTER (score <= threshold) AS kept_mean_excess,
       avg((excess_return > 0)::INT) FILTER (score <= threshold) AS kept_win_rate
FROM (SELECT *, unnest([1.5, 2, 2.5, 3, 4, 5]::DOUBLE[]) AS threshold FROM scored)
GROUP BY 1, 2
