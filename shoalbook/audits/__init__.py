"""Data quality checks on source data and stored tables. Audits only report and never fail a load."""
