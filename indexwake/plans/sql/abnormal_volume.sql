WITH $study,
volumes AS (
    SELECT symbol, date, CASE WHEN volume >= 0 THEN volume END AS known,
           row_number() OVER (PARTITION BY symbol ORDER BY date) AS number
    FROM first_bars
),
entered AS MATERIALIZED (
    SELECT enriched.*, number AS entry_number
    FROM enriched JOIN volumes ON symbol = ticker AND date = entry_date
)
SELECT event_id, action, avg(v.known) FILTER (v.date <= ann_date) AS baseline_volume,
       max(v.known) FILTER (v.date = entry_date) / nullif(baseline_volume, 0) AS entry_ratio,
       max(v.known) FILTER (v.date = exit_date) / nullif(baseline_volume, 0) AS exit_ratio,
       avg(v.known) FILTER (v.date >= entry_date) / nullif(baseline_volume, 0) AS window_ratio
FROM entered
JOIN volumes v ON v.symbol = ticker AND v.number >= entry_number - 60 AND v.date <= exit_date
GROUP BY 1, 2
