"""Test data builders and independent reference implementations for expected results."""
