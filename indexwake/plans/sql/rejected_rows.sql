WITH $inputs
SELECT 'index_events' AS source, event_id AS source_id, 'invalid_ann_date' AS reason,
       ann_date_after_close AS raw_value
FROM index_events ANTI JOIN valid_dates ON text = ann_date_after_close
UNION ALL
SELECT 'index_events', event_id, 'invalid_eff_date', eff_date_morning_of
FROM index_events ANTI JOIN valid_dates ON text = eff_date_morning_of
UNION ALL
SELECT 'index_events', event_id, 'blank_add_ticker', add_ticker
FROM index_events JOIN events USING (event_id) WHERE added IS NULL
UNION ALL
SELECT 'index_events', event_id, 'blank_del_ticker', del_ticker
FROM index_events JOIN events USING (event_id) WHERE deleted IS NULL
UNION ALL
SELECT 'daily_bars', bar_id, 'invalid_bar_date', bar_date
FROM daily_bars ANTI JOIN valid_dates ON text = bar_date
