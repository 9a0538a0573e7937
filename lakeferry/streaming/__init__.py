"""Continuous ingestion and table maintenance with Structured Streaming.

These jobs never drop late data, and their results are independent of arrival order, micro-batch
size and restarts.
"""
