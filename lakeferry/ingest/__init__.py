"""Ingestion of source tables into the lake: a single table, a list of tables, or one table across many schemas."""
