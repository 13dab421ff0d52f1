"""Audits of raw zone objects, based on a table with one row per line.

The input columns are ``object_key``, ``line_no``, ``arrival_ts``, ``landed_ts`` and ``body``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import floor_time, hour_folder, minutes
from tillhouse.operators.frames import null_safe_join
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.workspace import materialize

LATE_AFTER_MINUTES = 60

_LINES_PER_BUCKET = 65_536


def compute_hourly_inventory(lines: DataFrame) -> DataFrame:
    """Count objects, lines, bytes and late deliveries per hourly partition."""
    is_late = F.col("landed_ts") > F.col("arrival_ts") + minutes(LATE_AFTER_MINUTES)
    objects = lines.groupBy(
        floor_time(F.col("arrival_ts"), 60).alias("hour"), "object_key"
    ).agg(
        F.count("*").alias("lines"),
        F.sum(F.octet_length("body") + 1).alias("bytes"),
        F.bool_or(is_late).alias("late"),
    )
    return objects.groupBy(hour_folder(F.col("hour")).alias("hour_folder")).agg(
        F.count("*").alias("object_count"),
        F.sum("lines").alias("line_count"),
        F.sum("bytes").alias("total_bytes"),
        F.max("bytes").alias("largest_object_bytes"),
        F.count_if("late").alias("late_objects"),
    )


def fingerprint_objects(lines: DataFrame) -> DataFrame:
    """Compute each object's ``line_count``, ``landed_ts`` and 240-bit content ``fingerprint``.

    Each line is hashed with SHA-256 together with its position in the object, and the hashes are
    combined by XOR. The result is order-sensitive, but no task has to process a whole object.
    """
    digests = lines.select(
        "object_key",
        "line_no",
        "landed_ts",
        F.unhex(F.sha2("body", 256)).alias("digest"),
    )
    bucket = F.floor(F.col("line_no") / _LINES_PER_BUCKET)
    numbered = running_totals(
        digests, ["object_key"], bucket, ["line_no"], place=F.lit(1)
    )
    position_bytes = F.col("place").cast("string").cast("binary")
    hashed = numbered.withColumn(
        "hash", F.sha2(F.concat("digest", position_bytes), 256)
    )
    words = [
        F.conv(F.substring("hash", pos, 15), 16, 10).cast("bigint")
        for pos in (1, 16, 31, 46)
    ]
    return hashed.groupBy("object_key").agg(
        F.count("*").alias("line_count"),
        F.min("landed_ts").alias("landed_ts"),
        F.concat_ws("-", *(F.hex(F.bit_xor(word)) for word in words)).alias(
            "fingerprint"
        ),
    )


def find_redelivered_objects(lines: DataFrame) -> DataFrame:
    """Return objects that duplicate an earlier object's content, with its ``original_key``."""
    objects = materialize(fingerprint_objects(lines))
    earliest_key = F.min(F.struct("landed_ts", "object_key"))["object_key"]
    originals = (
        objects.groupBy("fingerprint")
        .agg(earliest_key.alias("original_key"), F.count("*").alias("deliveries"))
        .filter(F.col("deliveries") > 1)
    )
    return (
        null_safe_join(objects, originals, ["fingerprint"])
        .filter(F.col("object_key") != F.col("original_key"))
        .select("object_key", "original_key", "line_count", "landed_ts")
    )
