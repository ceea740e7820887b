white_space AS (
    SELECT string_agg(chr(code::INT), '') AS characters
    FROM unnest([9, 10, 11, 12, 13, 32, 133, 160, 5760] || range(8192, 8203)
                || [8232, 8233, 8239, 8287, 12288]) AS codes(code)
),
date_texts AS (
    SELECT text, trim(text, (FROM white_space)) AS bare
    FROM (
        SELECT bar_date AS text FROM daily_bars
        UNION SELECT ann_date_after_close FROM index_events
        UNION SELECT eff_date_morning_of FROM index_events
    )
),
valid_dates AS (
    SELECT text, try_strptime(bare, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) AS moment
    FROM date_texts
    WHERE regexp_full_match(bare, '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}')
      AND year(moment) > 0
),
events AS (
    SELECT event_id, index_code, received_at, ann.moment AS ann_date, eff.moment AS eff_date,
           nullif(upper(trim(add_ticker, (FROM white_space))), '') AS added,
           nullif(upper(trim(del_ticker, (FROM white_space))), '') AS deleted,
           event_type AS raw_type,
           coalesce(lower(trim(event_type, (FROM white_space))), '') AS event_type,
           CASE WHEN isfinite(trade_est_mm) THEN trade_est_mm END AS trade_est_mm
    FROM index_events
    JOIN valid_dates ann ON ann.text = ann_date_after_close
    JOIN valid_dates eff ON eff.text = eff_date_morning_of
),
actions AS (
    SELECT event_id, ann_date, eff_date, ticker, action, event_type, trade_est_mm,
           event_type || '_' || action AS classification
    FROM (
        SELECT *, added AS ticker, 'add' AS action FROM events
        UNION ALL SELECT *, deleted, 'del' FROM events
    )
    WHERE ticker IS NOT NULL
),
bars AS (
    SELECT bar_id, moment AS date, upper(trim(symbol, (FROM white_space))) AS symbol,
           CASE WHEN isfinite(open_daily) THEN open_daily END AS open,
           CASE WHEN isfinite(close_daily) THEN close_daily END AS close,
           volume_daily AS volume
    FROM daily_bars JOIN valid_dates ON text = bar_date
),
first_bars AS (
    SELECT * FROM bars WHERE symbol <> ''
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY bar_id) = 1
)
