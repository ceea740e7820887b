WITH $study, $feed,
baseline AS (
    SELECT classification, avg(excess_return) AS mean, stddev_samp(excess_return) AS spread
    FROM results GROUP BY 1 HAVING count(DISTINCT excess_return) > 1
),
messages AS (
    WITH subjects AS (SELECT *, 'QQQ' AS hedge_symbol FROM feed_actions),
    $pricing
    FROM results
)
SELECT action_id, ticker, classification, excess_return, (excess_return - mean) / spread AS z_score
FROM messages JOIN baseline USING (classification)
WHERE abs(z_score) > 2
