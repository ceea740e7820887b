WITH $study
SELECT classification, $measures FROM results GROUP BY classification
