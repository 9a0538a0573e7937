"""Data sources: catalogs, databases, exported table histories and file directories."""
