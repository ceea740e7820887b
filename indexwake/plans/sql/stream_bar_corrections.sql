WITH $inputs, $corrections
SELECT symbol, date::DATE AS trade_day, version_count, correction_id, issued_at, is_cancel,
       IF(is_cancel, NULL, open) AS open, IF(is_cancel, NULL, close) AS close
FROM winners
