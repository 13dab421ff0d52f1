"""Jobs that transform stored record batches and write their responses."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.batches import (
    build_responses,
    explode_responses,
    parse_requests,
    response_document,
)
from tillhouse.operators.events import drop_blank_lines

logger = logging.getLogger(__name__)


def write_responses(
    batches: DataFrame, path: str, response: Column | str = "records"
) -> int:
    """Write one response per batch to a new Parquet folder; return the number of records."""
    observation = Observation()
    record_count = F.zeroifnull(F.sum(F.size("records"))).alias("records")
    responses = build_responses(batches).observe(observation, record_count)
    responses.select("batch_id", response).write.parquet(path)
    count = observation.get["records"]
    logger.info("answered %d records into %s", count, path)
    return count


def process_request_documents(
    spark: SparkSession, requests_path: str, responses_path: str
) -> int:
    """Run :func:`write_responses` on JSON Lines requests, storing a JSON ``response`` for each."""
    documents = drop_blank_lines(spark.read.text(requests_path).toDF("body"))
    response_json = response_document(F.col("records")).alias("response")
    return write_responses(parse_requests(documents), responses_path, response_json)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored responses as one row per record."""
    return explode_responses(spark.read.parquet(path))
