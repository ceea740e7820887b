WITH $inputs
SELECT * EXCLUDE (event_id, classification) FROM actions
