"""Load deliveries into the store. Unmatched rows are stored with null ids."""
