"""The reconciliation's DataFrame plans."""
