WITH $study
SELECT classification, side,
       row_number() OVER (
           PARTITION BY classification, side
           ORDER BY IF(side = 'best', -excess_return, excess_return), event_id
       )::INT AS position,
       event_id, ticker, ann_date, excess_return
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM results)
QUALIFY position <= 10
