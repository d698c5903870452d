"""Algorithms over multiple graphs stored in a single edge table."""
