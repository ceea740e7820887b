WITH $inputs,
pending AS (FROM actions WHERE ann_date < eff_date),
pairs AS (
    SELECT a.event_id, a.action, b.action AS other_action
    FROM pending a
    JOIN pending b ON a.ticker = b.ticker AND a.event_id <> b.event_id
        AND a.ann_date < b.eff_date AND b.ann_date < a.eff_date
)
SELECT event_id, action, ticker, count(other_action) AS overlap_count,
       count(*) FILTER (other_action <> action) AS opposite_count
FROM actions LEFT JOIN pairs USING (event_id, action)
GROUP BY 1, 2, 3
