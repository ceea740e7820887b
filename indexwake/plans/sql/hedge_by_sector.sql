WITH $inputs, $sectors,
subjects AS (
    SELECT a.*, s.sector, coalesce(h.hedge_symbol, 'QQQ') AS hedge_symbol
    FROM actions a
    ASOF LEFT JOIN sectors s ON ticker = listed_symbol AND ann_date >= listed_from
    LEFT JOIN sector_hedges h ON h.sector = s.sector
),
history AS (FROM bars),
$pricing
SELECT event_id, action, sector, hedge_symbol, stock_return, hedge_return, excess_return FROM hedged
