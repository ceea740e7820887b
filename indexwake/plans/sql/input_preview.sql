WITH $inputs
SELECT 'actions' AS section, row_number() OVER (ORDER BY event_id, action)::INT AS position,
       event_id AS source_id, ticker AS symbol, ann_date AS date
FROM actions QUALIFY position <= 10
UNION ALL
SELECT 'bars', row_number() OVER (ORDER BY bar_id)::INT AS position, bar_id, symbol, date
FROM bars QUALIFY position <= 5
UNION ALL
SELECT 'symbols', row_number() OVER (ORDER BY bar_id)::INT AS position, bar_id, symbol, date
FROM bars WHERE bar_id IN (SELECT min(bar_id) FROM bars WHERE symbol <> '' GROUP BY symbol)
QUALIFY position <= 20
