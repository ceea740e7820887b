WITH $study,
positions AS (
    SELECT *,
           eff_date <= ann_date
               OR EXISTS (FROM first_bars WHERE symbol = ticker AND date >= eff_date) AS is_over
    FROM enriched
)
SELECT event_id, action, ticker,
       CASE WHEN entry_date IS NOT NULL THEN IF(is_over, 'closed', 'open')
            ELSE IF(is_over, 'missed', 'waiting') END AS status,
       entry_date, exit_date AS last_date, stock_return AS return_so_far
FROM positions
