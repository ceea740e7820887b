WITH $study
SELECT classification, $measures, count(*) FILTER (abs(z_score) > 2) AS outlier_count
FROM (SELECT *, $z_score AS z_score FROM results)
GROUP BY classification
