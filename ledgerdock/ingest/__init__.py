"""Data ingestion: column naming, type conversion, validation, and the imports built on them."""
