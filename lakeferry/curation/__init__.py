"""Build curated tables from landed batches, using the primary keys recorded at ingestion."""
