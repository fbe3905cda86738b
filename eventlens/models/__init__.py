"""Models trained on job logs, sessions and time series."""
