"""Source schemas, readers and storage utilities."""
