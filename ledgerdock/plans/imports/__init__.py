"""Jobs that load files and batches into tables."""
