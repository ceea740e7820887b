WITH $inputs, $sectors,
market AS (
    SELECT symbol, date, sector, close * volume AS turnover
    FROM first_bars ASOF JOIN sectors ON symbol = listed_symbol AND date >= listed_from
    WHERE close > 0 AND volume > 0
),
dated AS (
    SELECT actions.*, date AS match_date
    FROM actions ASOF LEFT JOIN first_bars ON ticker = symbol AND ann_date >= date
),
peers AS (
    SELECT ticker, match_date,
           first(other.symbol ORDER BY abs(other.turnover - own.turnover), other.symbol)
               AS hedge_symbol
    FROM dated
    JOIN market own ON own.symbol = ticker AND own.date = match_date
    JOIN market other
        ON other.date = own.date AND other.sector = own.sector AND other.symbol <> ticker
    GROUP BY 1, 2
),
subjects AS (FROM dated LEFT JOIN peers USING (ticker, match_date)),
history AS (FROM bars),
$pricing
SELECT event_id, action, match_date, hedge_symbol AS peer_symbol, hedge_return AS peer_return,
       excess_return AS peer_excess_return
FROM hedged WHERE stock_return IS NOT NULL
