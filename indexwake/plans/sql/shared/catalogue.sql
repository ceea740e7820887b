SELECT symbol, (100 * year(date) + month(date))::INT AS month,
       count(DISTINCT date) AS date_count, count(*) AS bar_count,
       min(date) AS first_date, max(date) AS last_date,
       first(open ORDER BY date, bar_id) AS first_open,
       first(close ORDER BY date DESC, bar_id) AS last_close
FROM delivered WHERE symbol <> '' GROUP BY 1, 2
