"""The published reports: the catch matrix, the catch extract and the status summaries."""
