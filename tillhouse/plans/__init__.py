"""Batch jobs that move data between data lake zones."""
