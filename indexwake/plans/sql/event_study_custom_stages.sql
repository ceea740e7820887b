WITH $inputs, $feed, $sectors,
subjects AS (
    SELECT ticker, ann_date, eff_date, sector AS classification, 'QQQ' AS hedge_symbol
    FROM feed_actions ASOF LEFT JOIN sectors ON ticker = listed_symbol AND ann_date >= listed_from
),
history AS (FROM bars),
$pricing
SELECT classification, $measures,
       count(*) FILTER (classification IS NOT NULL AND abs(z_score) > 2) AS outlier_count
FROM (SELECT *, $z_score AS z_score FROM results)
GROUP BY classification
