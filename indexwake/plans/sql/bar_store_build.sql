WITH $inputs, delivered AS (FROM bars)
$catalogue
