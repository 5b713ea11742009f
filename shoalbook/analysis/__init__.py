"""Analytical queries on catches, local time series and stock status."""
