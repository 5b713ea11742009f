"""Reconciling species codes and names with the master list and its regional aliases."""
