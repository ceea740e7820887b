WITH $inputs, $corrections, $corrected_deliveries
$catalogue
