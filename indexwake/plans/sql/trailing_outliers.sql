WITH $study,
known AS (
    SELECT d.classification, d.exit_date, count(*) AS size, avg(excess_return) AS mean,
           stddev_samp(excess_return) AS spread, min(excess_return) = max(excess_return) AS is_flat
    FROM (SELECT DISTINCT classification, exit_date FROM results) d
    JOIN results r ON r.classification = d.classification AND r.exit_date < d.exit_date
    GROUP BY 1, 2
)
SELECT event_id, action, classification, coalesce(size, 0) AS history_count,
       CASE WHEN size > 1 THEN IF(is_flat, 0, (excess_return - mean) / spread) END AS z_score,
       coalesce(abs(z_score) > 2, false) AS is_outlier
FROM results LEFT JOIN known USING (classification, exit_date)
