WITH $inputs, $feed
SELECT * EXCLUDE (kind, verb, action) FROM labelled_feed
