WITH $inputs
SELECT correction_id, trade_day::TIMESTAMP AS date,
       upper(trim(ticker, (FROM white_space))) AS symbol,
       CASE WHEN isfinite(px_open) THEN px_open END AS open,
       CASE WHEN isfinite(px_close) THEN px_close END AS close,
       CASE WHEN isfinite(shares_traded) THEN shares_traded END AS volume,
       is_cancel, issued_at, received_at
FROM bar_corrections WHERE trade_day IS NOT NULL
