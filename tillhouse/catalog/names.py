"""Database, table and dataset names used by analysts and dashboards."""

RAW_DB = "raw_db"
RAW_TABLE = "raw_sales"

CURATED_DB = "curated_db"
SALES_TABLE = "sales"
SUMMARY_TABLE = "daily_sales_summary"
SALES_DATASET = "SalesData"
