$inputs,
subjects AS (SELECT *, 'QQQ' AS hedge_symbol FROM actions),
history AS (FROM bars),
$pricing
