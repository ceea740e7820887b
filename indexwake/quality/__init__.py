"""Reports on input data quality and its impact on the results."""
