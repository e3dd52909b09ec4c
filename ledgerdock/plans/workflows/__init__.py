"""End-to-end workflows that create tables, load data and run a SQL script."""
