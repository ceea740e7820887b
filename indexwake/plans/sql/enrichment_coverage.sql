WITH $study,
counts AS (
    SELECT count(*) AS total_count, count(excess_return) AS enriched_count,
           total_count - enriched_count AS unenriched_count,
           coalesce(100 * unenriched_count / nullif(total_count, 0), 0) AS unenriched_pct
    FROM enriched
)
SELECT total_count, enriched_count, unenriched_count,
       100 - unenriched_pct AS enriched_pct, unenriched_pct
FROM counts
