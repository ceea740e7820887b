WITH $study,
first_run AS (
    WITH subjects AS (
        SELECT *, 'QQQ' AS hedge_symbol FROM actions
        WHERE event_id IN (SELECT event_id FROM events WHERE received_at < '2022-10-01')
    ),
    history AS (FROM bars WHERE date < '2022-10-01'),
    $pricing
    SELECT event_id, action, enriched AS whole_row FROM enriched
)
SELECT e.*, coalesce(abs($z_score) > 2, false) AS is_outlier,
       CASE WHEN whole_row IS NULL THEN 'inserted'
            WHEN whole_row IS DISTINCT FROM e THEN 'updated' ELSE 'unchanged' END AS change
FROM enriched e LEFT JOIN first_run USING (event_id, action)
