WITH $study,
unhedged AS (
    SELECT * REPLACE (
        NULL::DOUBLE AS hedge_entry_open, NULL::DOUBLE AS hedge_exit_close,
        CASE WHEN entry_date IS NOT NULL THEN 0::DOUBLE END AS hedge_return,
        stock_return AS excess_return
    )
    FROM enriched
)
SELECT * EXCLUDE (event_id), coalesce(abs($z_score) > 2, false) AS is_outlier FROM unhedged
