"""Schemas, readers and writers for the ledger and its derived tables."""
