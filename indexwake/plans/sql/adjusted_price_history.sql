WITH $inputs,
$notices,
payouts AS (SELECT symbol, ex_date, sum(cash) AS cash FROM notices WHERE cash > 0 GROUP BY 1, 2),
eves AS (
    SELECT p.*, max(b.date)::DATE AS day, arg_max(b.close, b.date) AS close
    FROM payouts p JOIN first_bars b ON b.symbol = p.symbol AND b.date < p.ex_date AND b.close > 0
    GROUP BY ALL
),
dividends AS (
    SELECT *, close / (
        SELECT coalesce(product(ratio), 1) FROM notices n
        WHERE n.symbol = e.symbol AND n.ex_date > e.day AND n.ex_date <= e.ex_date
    ) AS price
    FROM eves e
),
factors AS (
    SELECT *,
        (SELECT coalesce(product(ratio), 1) FROM notices n
         WHERE n.symbol = b.symbol AND n.ex_date > b.date::DATE) AS split_factor,
        (SELECT coalesce(product(1 - cash / price), 1) FROM dividends d
         WHERE d.symbol = b.symbol AND d.ex_date > b.date::DATE AND cash < price) AS dividend_factor
    FROM first_bars b
)
SELECT symbol, date, open * dividend_factor / split_factor AS open,
       close * dividend_factor / split_factor AS close, volume * split_factor AS volume,
       split_factor, dividend_factor
FROM factors
