"""Models trained on historical data: forecasts, breakouts, launch clusters, categories and themes."""
