"""Streaming ingestion of new files in the delivery tables."""
