"""Reusable DataFrame transformations for building jobs. None of them writes to storage."""
