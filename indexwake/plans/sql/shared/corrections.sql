versions AS (
    SELECT DISTINCT upper(trim(ticker, (FROM white_space))) AS symbol, trade_day::TIMESTAMP AS date,
           correction_id, issued_at, coalesce(is_cancel, false) AS is_cancel,
           CASE WHEN isfinite(px_open) THEN px_open END AS open,
           CASE WHEN isfinite(px_close) THEN px_close END AS close,
           CASE WHEN isfinite(shares_traded) THEN shares_traded END AS volume
    FROM bar_corrections
    WHERE trade_day IS NOT NULL AND trim(ticker, (FROM white_space)) <> ''
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY symbol, date) AS version_count FROM versions
    QUALIFY row_number()
        OVER (PARTITION BY symbol, date ORDER BY issued_at DESC, correction_id DESC) = 1
),
corrected_bars AS (
    SELECT symbol, date, open, close, volume, correction_id FROM winners WHERE NOT is_cancel
    UNION ALL
    SELECT symbol, date, open, close, volume, NULL
    FROM first_bars ANTI JOIN winners USING (symbol, date)
)
