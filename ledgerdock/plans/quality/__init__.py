"""Data quality reports on staged and loaded transactions."""
