"""A three-zone sales data lake on Spark: ingested raw JSON, curated Parquet and summary tables."""

from tillhouse.lake import Lake
from tillhouse.session import build_session

__all__ = ["Lake", "build_session"]
