WITH $inputs
SELECT * FROM bars
