"""Ingestion monitoring based on the run ledger and lake file listings."""
