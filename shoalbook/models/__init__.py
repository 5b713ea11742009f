"""Statistical models for the local time series."""
