WITH $inputs
SELECT symbol, date, count(*) AS row_count, min(bar_id) AS kept_bar_id,
       count(DISTINCT [open, close]) AS price_versions,
       min(close) AS min_close, max(close) AS max_close
FROM bars WHERE symbol <> ''
GROUP BY 1, 2 HAVING count(*) > 1
