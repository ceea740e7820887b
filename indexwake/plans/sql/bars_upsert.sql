WITH $inputs, $corrections
SELECT * FROM corrected_bars
