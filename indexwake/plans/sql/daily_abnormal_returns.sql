WITH $inputs, $sessions
SELECT * EXCLUDE (number) FROM daily
