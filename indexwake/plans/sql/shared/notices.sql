notices AS (
    SELECT upper(trim(symbol, (FROM white_space))) AS symbol, ex_date,
           IF(kind = 'split' AND isfinite(split_ratio) AND split_ratio > 0, split_ratio, 1)
               AS ratio,
           IF(kind = 'dividend' AND isfinite(cash_per_share), greatest(cash_per_share, 0), 0)
               AS cash
    FROM (
        SELECT DISTINCT *, lower(trim(notice_type, (FROM white_space))) AS kind
        FROM corporate_actions
    )
)
