"""Batch jobs that write the data lake's tables."""
