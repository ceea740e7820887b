WITH $study
SELECT * EXCLUDE (event_id), coalesce(abs($z_score) > 2, false) AS is_outlier FROM enriched
