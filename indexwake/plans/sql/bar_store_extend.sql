WITH $inputs, $corrections,
delivered AS (
    SELECT bar_id, symbol, date, open, close FROM bars
    UNION ALL
    SELECT NULL, symbol, date, open, close FROM winners
    WHERE NOT is_cancel AND date > (SELECT max(date) FROM bars)
)
$catalogue
