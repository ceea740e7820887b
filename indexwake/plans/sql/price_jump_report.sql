WITH $inputs, $sessions, $notices,
jumps AS (
    SELECT s.symbol, s.date, p.date AS prev_date, s.close, p.close AS paid,
           (s.close - p.close) / p.close AS daily_return
    FROM sessions s JOIN sessions p ON p.symbol = s.symbol AND p.number = s.number - 1
    WHERE 1 + daily_return > 1.4 OR (1 + daily_return) * 1.4 < 1
),
applying AS (
    SELECT j.*, ratio, cash,
           product(ratio) OVER (PARTITION BY j.symbol, date ORDER BY ex_date) AS shares
    FROM jumps j
    LEFT JOIN notices n
        ON n.symbol = j.symbol AND ex_date > prev_date::DATE AND ex_date <= date::DATE
)
SELECT symbol, date, prev_date, daily_return,
       (close * coalesce(product(ratio), 1) + coalesce(sum(cash * shares), 0) - paid) / paid
           AS adjusted_return,
       1 + adjusted_return <= 1.4 AND (1 + adjusted_return) * 1.4 >= 1 AS is_explained
FROM applying
GROUP BY symbol, date, prev_date, daily_return, close, paid
