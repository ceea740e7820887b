WITH $inputs
SELECT event_id, action, ticker, eff_date, date AS exit_date
FROM actions ASOF LEFT JOIN first_bars ON ticker = symbol AND eff_date >= date
