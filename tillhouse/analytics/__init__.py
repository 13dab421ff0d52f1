"""Metrics and aggregations for the sales dashboards."""
