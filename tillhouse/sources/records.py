"""Read the record envelopes that producers write to a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.times import to_utc
from tillhouse.operators.frames import empty_frame
from tillhouse.sources.files import FileSystem, file_stream_reader

ENVELOPE_SCHEMA = (
    "record_id string, producer string, arrival_ts timestamp_ntz, data string"
)


def read_records(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    file_format: str = "parquet",
    max_bytes_per_batch: int | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Read envelopes from a landing directory as a batch or a stream. Empty if there are no files.

    A null ``arrival_ts`` defaults to the file's modification time. Redeliveries are only detected
    downstream if they carry the timestamp of the original delivery.

    A stream that is the directory's only consumer can move processed files to ``archive``, so that
    each trigger lists only the backlog.
    """
    fs = FileSystem(spark, path)
    if streaming:
        fs.make_folder(path)
        reader = file_stream_reader(spark, max_bytes_per_batch)
        if archive:
            reader = reader.options(cleanSource="archive", sourceArchiveDir=archive)
    elif fs.exists(path):
        reader = spark.read
    else:
        return empty_frame(spark, ENVELOPE_SCHEMA)
    envelopes_df = reader.schema(ENVELOPE_SCHEMA).format(file_format).load(path)
    modified_ts = to_utc(F.col("_metadata.file_modification_time"))
    return envelopes_df.withColumn("arrival_ts", F.coalesce("arrival_ts", modified_ts))
