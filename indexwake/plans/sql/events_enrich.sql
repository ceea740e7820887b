WITH $study
SELECT * FROM enriched
