"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns and treat null text as empty. The
jobs in :mod:`shoalbook.llm.jobs` apply them to the tables in a directory.
"""
