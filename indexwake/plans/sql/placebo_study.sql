WITH $inputs,
subjects AS (
    SELECT shift_days, classification, ticker, 'QQQ' AS hedge_symbol,
           ann_date - to_days(shift_days) AS ann_date, eff_date - to_days(shift_days) AS eff_date
    FROM (SELECT *, unnest([0, 28, 56, 84]) AS shift_days FROM actions)
),
history AS (FROM bars),
$pricing
SELECT shift_days, classification, $measures FROM results GROUP BY 1, 2
