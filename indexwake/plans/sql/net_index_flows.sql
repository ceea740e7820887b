WITH $inputs,
changes AS (
    SELECT actions.* FROM actions JOIN (SELECT event_id, index_code FROM events) USING (event_id)
    QUALIFY event_id
        = min(event_id) OVER (PARTITION BY index_code, ticker, action, ann_date, eff_date)
),
flows AS (
    SELECT ticker, eff_date::DATE AS eff_day, count(*) AS change_count,
           count(*) FILTER (coalesce(trade_est_mm, 0) <= 0) AS unsized_count,
           coalesce(sum(trade_est_mm) FILTER (trade_est_mm > 0 AND action = 'add'), 0) AS buy_mm,
           coalesce(sum(trade_est_mm) FILTER (trade_est_mm > 0 AND action = 'del'), 0) AS sell_mm,
           buy_mm - sell_mm AS net_mm, min(ann_date) AS announced
    FROM changes GROUP BY 1, 2
),
turnovers AS (
    SELECT ticker, eff_day,
           avg(close * volume) FILTER (close > 0 AND volume >= 0) / 1e6 AS turnover_mm
    FROM (
        FROM flows JOIN first_bars ON symbol = ticker AND date <= announced
        QUALIFY row_number() OVER (PARTITION BY ticker, eff_day ORDER BY date DESC) <= 60
    )
    GROUP BY 1, 2
)
SELECT * EXCLUDE (announced), abs(net_mm) / nullif(turnover_mm, 0) AS days_to_trade
FROM flows LEFT JOIN turnovers USING (ticker, eff_day)
