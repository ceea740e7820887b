WITH $study,
entries AS (SELECT *, date_trunc('quarter', entry_date)::DATE AS quarter_start FROM results),
decisions AS (
    SELECT q.classification, q.quarter_start, count(h.excess_return) AS history_count,
           avg(h.excess_return) AS history_mean,
           IF(history_count >= 30 AND abs(history_mean) > 0.002, sign(history_mean), 0)::INT AS side
    FROM (SELECT DISTINCT classification, quarter_start FROM entries) q
    LEFT JOIN results h ON h.classification = q.classification AND h.eff_date < q.quarter_start
    GROUP BY 1, 2
),
trades AS (
    SELECT *, nullif(side, 0) * excess_return - 0.002 AS earning
    FROM entries JOIN decisions USING (classification, quarter_start)
)
SELECT classification, quarter_start, count(*) AS event_count, history_count, history_mean, side,
       coalesce(sum(earning), 0) AS net_return, avg((earning > 0)::INT) AS win_rate,
       sum(net_return) OVER (PARTITION BY classification ORDER BY quarter_start)
           AS cumulative_return
FROM trades GROUP BY classification, quarter_start, history_count, history_mean, side
