WITH $inputs
SELECT (SELECT count(*) FROM events) AS event_count, count(*) AS action_count,
       count(DISTINCT ticker) AS ticker_count,
       min(ann_date) AS first_ann_date, max(ann_date) AS last_ann_date,
       (SELECT count(*) FROM bars) AS bar_count,
       (SELECT min(date) FROM bars) AS first_bar_date,
       (SELECT max(date) FROM bars) AS last_bar_date,
       count(*) FILTER (ann_date < (SELECT min(date) FROM bars)) AS actions_before_bars
FROM actions
