"""Crawler and SQL queries over the tables in a data directory, each in its own scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillhouse.sources.datasets import load_lake, load_table
from tillhouse.sources.results import read_query_result, save_query_result
from tillhouse.sources.workspace import scratch_folder

REGIONAL_EXTRACT = """
SELECT id, region, sales, event_time, note
FROM sales
WHERE region IN ('Norvane Reach', 'Isles/Outer', 'Tollow, Old Town', '01')
"""

ZONES_BY_REGION = """
WITH figures AS (
  SELECT nullif(CAST(region AS STRING), '') AS region,
         count(*) AS raw_events, 0 AS curated_rows, 0 AS total_sales
  FROM raw_db.raw_sales
  GROUP BY 1
  UNION ALL
  SELECT region, 0, count(*), 0 FROM curated_db.sales GROUP BY region
  UNION ALL
  SELECT region, 0, 0, total_sales FROM curated_db.daily_sales_summary
)
SELECT region,
       sum(raw_events) AS raw_events,
       sum(curated_rows) AS curated_rows,
       CAST(sum(total_sales) AS DECIMAL(22, 2)) AS total_sales
FROM figures
GROUP BY region
"""
