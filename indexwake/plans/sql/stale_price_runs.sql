WITH $inputs,
islands AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date)
              - row_number() OVER (PARTITION BY symbol, open, close ORDER BY date) AS island
    FROM first_bars
)
SELECT symbol, min(date) AS run_start, max(date) AS run_end, count(*) AS bar_count, close
FROM islands WHERE close IS NOT NULL
GROUP BY symbol, open, close, island HAVING count(*) >= 3
