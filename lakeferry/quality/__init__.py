"""Data quality checks for source and landed data: primary keys, foreign keys, change timestamps and completeness."""
