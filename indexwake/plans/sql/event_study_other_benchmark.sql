WITH $inputs,
subjects AS (SELECT *, 'ZBROAD' AS hedge_symbol FROM actions),
history AS (FROM bars),
$pricing
SELECT * EXCLUDE (event_id), coalesce(abs($z_score) > 3, false) AS is_outlier FROM enriched
