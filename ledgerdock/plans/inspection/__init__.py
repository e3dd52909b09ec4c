"""Import dry runs that preview headers, fields, inferred types and rejected rows."""
