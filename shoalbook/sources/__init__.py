"""Data sources and sinks: delivered files, stored tables and CSV exports."""
