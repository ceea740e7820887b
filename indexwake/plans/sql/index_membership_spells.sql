WITH $inputs,
turns AS (
    SELECT index_code, ticker, eff_date, action
    FROM actions JOIN (SELECT event_id, index_code FROM events) USING (event_id)
    WHERE index_code IS NOT NULL
    QUALIFY action <> lag(action, 1, 'del')
        OVER (PARTITION BY index_code, ticker ORDER BY eff_date, action DESC)
)
SELECT index_code, ticker, eff_date AS member_from,
       lead(eff_date) OVER (PARTITION BY index_code, ticker ORDER BY eff_date, action DESC)
           AS member_until
FROM turns QUALIFY action = 'add'
