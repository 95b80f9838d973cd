"""Models fitted to the ledger."""
