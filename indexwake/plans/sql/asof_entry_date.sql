WITH $inputs
SELECT event_id, action, ticker, ann_date, date AS entry_date
FROM actions ASOF LEFT JOIN first_bars ON ticker = symbol AND ann_date < date
