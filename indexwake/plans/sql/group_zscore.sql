WITH $study
SELECT event_id, action, classification, excess_return, $z_score AS z_score,
       coalesce(abs(z_score) > 2, false) AS is_outlier
FROM enriched
