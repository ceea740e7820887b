WITH $inputs, $feed,
subjects AS (SELECT *, 'QQQ' AS hedge_symbol FROM feed_actions),
history AS (FROM bars),
$pricing
SELECT classification, $measures FROM results GROUP BY classification
