WITH $inputs
SELECT row_number() OVER (ORDER BY count(*) DESC, ticker)::INT AS position, ticker,
       count(*) AS approx_count
FROM actions GROUP BY ticker QUALIFY position <= 20
