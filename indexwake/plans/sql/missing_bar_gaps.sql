WITH $inputs,
steps AS (
    SELECT symbol, day, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS next_day
    FROM (SELECT DISTINCT symbol, date::DATE AS day FROM first_bars)
)
SELECT s.symbol, min(m.day) AS gap_start, max(m.day) AS gap_end, count(*) AS missing_days
FROM steps s JOIN steps m ON m.symbol = 'QQQ' AND m.day > s.day AND m.day < s.next_day
GROUP BY s.symbol, s.day
