"""Table maintenance jobs."""
