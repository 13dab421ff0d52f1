"""Data quality reports for the stream, the raw zone and the curated table."""
