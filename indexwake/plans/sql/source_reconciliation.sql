WITH $inputs, $feed,
in_events AS (
    SELECT index_code, ann_date::DATE AS ann_day, ticker, action, count(*) AS n,
           max(eff_date::DATE) AS event_eff_day
    FROM actions JOIN (SELECT event_id, index_code FROM events) USING (event_id)
    GROUP BY ALL
),
in_feed AS (
    SELECT index_code, ann_date::DATE AS ann_day, ticker, action, count(*) AS n,
           max(eff_date::DATE) AS feed_eff_day
    FROM feed_actions WHERE action IN ('add', 'del')
    GROUP BY ALL
)
SELECT index_code, ann_day, ticker, action,
       coalesce(e.n, 0) AS event_rows, coalesce(f.n, 0) AS feed_rows,
       event_eff_day, feed_eff_day,
       CASE WHEN f.n IS NULL THEN 'only_events' WHEN e.n IS NULL THEN 'only_feed'
            WHEN event_eff_day = feed_eff_day THEN 'match' ELSE 'date_differs' END AS status
FROM in_events e FULL JOIN in_feed f USING (index_code, ann_day, ticker, action)
WHERE index_code IS NOT NULL
