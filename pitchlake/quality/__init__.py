"""Data tests, quarantine and reconciliation between sources."""
