"""Models fitted to prices and results: hedge ratios, forecasts, clusters and anomalies."""
