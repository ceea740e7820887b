WITH $study, $sessions,
observations AS (
    SELECT event_id, action, daily_return AS y, benchmark_return AS x
    FROM results JOIN daily ON symbol = ticker AND date <= ann_date
    WHERE benchmark_return IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, action ORDER BY date DESC) <= 120
)
SELECT event_id, action, count(x) AS observation_count,
       CASE WHEN count(x) >= 30 AND min(x) < max(x) THEN regr_intercept(y, x) END AS alpha,
       CASE WHEN count(x) >= 30 AND min(x) < max(x) THEN regr_slope(y, x) END AS beta,
       stock_return - beta * hedge_return AS beta_hedged_return
FROM results LEFT JOIN observations USING (event_id, action)
GROUP BY event_id, action, stock_return, hedge_return
