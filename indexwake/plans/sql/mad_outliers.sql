WITH $study,
centred AS (
    SELECT *, excess_return - median(excess_return) OVER (PARTITION BY classification) AS gap
    FROM enriched
),
scaled AS (SELECT *, median(abs(gap)) OVER (PARTITION BY classification) AS spread FROM centred)
SELECT event_id, action, classification, excess_return,
       CASE WHEN gap IS NULL THEN NULL WHEN spread = 0 THEN 0 ELSE gap / (1.4826 * spread) END
           AS robust_z,
       coalesce(abs(robust_z) > 2, false) AS is_outlier
FROM scaled
