"""Readers and writers for files, CSV text stored in tables, and the standard input datasets."""
