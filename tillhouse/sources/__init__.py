"""Readers and writers for data lake zones and tables."""
