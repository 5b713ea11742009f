"""Maintenance of stored tables: the bridge table, citations, corrections and revisions."""
