WITH $study,
summary AS (SELECT classification, $measures FROM results GROUP BY classification)
SELECT classification, 'mean_excess_return' AS metric, mean_excess_return AS value,
       0::DOUBLE AS baseline
FROM summary
UNION ALL
SELECT classification, 'win_rate', win_rate, 0.5 FROM summary
