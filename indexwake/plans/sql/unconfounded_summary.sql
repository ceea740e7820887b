WITH $study,
first_reports AS (
    SELECT enriched.*
    FROM enriched JOIN (SELECT event_id, index_code FROM events) USING (event_id)
    WHERE ann_date < eff_date
    QUALIFY event_id
        = min(event_id) OVER (PARTITION BY index_code, ticker, action, ann_date, eff_date)
),
samples AS (
    SELECT 'all' AS "sample", * FROM enriched
    UNION ALL
    SELECT 'clean', a.* FROM first_reports a
    ANTI JOIN first_reports b ON a.ticker = b.ticker AND a.event_id <> b.event_id
        AND a.ann_date < b.eff_date AND b.ann_date < a.eff_date
)
SELECT "sample", classification, $measures
FROM samples WHERE excess_return IS NOT NULL
GROUP BY 1, 2
