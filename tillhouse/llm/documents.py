"""Helpers for joining results back to their source documents.

A document has a ``doc_id`` and a ``text``. Result tables use ``doc_id`` and ``text_hash`` as a
composite join key, so a document with a null or duplicate ID never gets another text's result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import let, quote_name
from tillhouse.llm.storage import checkpoint_with_count

KEY_COLUMNS = ("doc_id", "text_hash")
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_MAX_BROADCAST_IDS = 2_000_000


def select_with_key(docs_df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the document key columns, ``text`` and ``extra_cols``."""
    doc_id = F.col("doc_id").cast("bigint")
    return docs_df.select(
        doc_id, F.xxhash64("text").alias("text_hash"), "text", *extra_cols
    )


def join_results(docs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Left join ``results_df`` (at most one row per key), replacing columns with the same name."""
    result_cols = [name for name in results_df.columns if name not in KEY_COLUMNS]
    joined_df = _join(docs_df.drop(*result_cols), results_df, "left")
    return joined_df.select(
        "doc.*", *(f"result.{quote_name(name)}" for name in result_cols)
    )


def drop_rejected(docs_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Drop documents whose ``kept`` flag is false in ``decisions_df``. Other rows are unchanged."""
    return _join(
        docs_df, decisions_df.filter(~F.col("kept")).select(*KEY_COLUMNS), "left_anti"
    )


def deduplicate_and_drop_rejected(
    docs_df: DataFrame, decisions_df: DataFrame
) -> DataFrame:
    """Like :func:`drop_rejected`, but also deduplicate by key. Both steps share one shuffle."""
    # Unless both keys have exactly the same type, the join casts one and shuffles again.
    join_key = (
        F.struct(*KEY_COLUMNS)
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("key")
    )
    deduped_df = (
        select_with_key(docs_df, F.struct("*").alias("row"))
        .select(join_key, "row")
        .dropDuplicates(["key"])
    )
    rejected_df = decisions_df.filter(~F.col("kept")).select(join_key)
    return deduped_df.join(rejected_df.hint("shuffle_hash"), "key", "left_anti").select(
        "row.*"
    )


def filter_by_ids(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Semi join to ``ids_df`` on ``doc_id``, broadcasting small ID sets to avoid a text shuffle."""
    ids_df, num_ids = checkpoint_with_count(ids_df.select("doc_id").distinct())
    return docs_df.join(
        F.broadcast(ids_df) if num_ids <= _MAX_BROADCAST_IDS else ids_df,
        "doc_id",
        "semi",
    )


def encode_utf8(text: Column | str) -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Remove the byte ranges ``spans`` from ``data``. The ranges must be sorted and disjoint."""

    def concat_gaps(value: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(value).cast("bigint"))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: value.substr(start + 1, end - start).cast("string"),
        )
        return F.concat_ws("", gaps).cast("binary")

    return let(data, concat_gaps)


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Remove byte ranges from ``text``, dropping each character whose last byte is in ``spans``."""

    def remove_aligned_spans(data: Column) -> Column:
        def is_continuation_byte(pos: Column) -> Column:
            return data.substr(pos + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        def find_char_start(pos: Column) -> Column:
            return F.coalesce(
                *(F.when(~is_continuation_byte(pos - i), pos - i) for i in range(4)),
                pos,
            )

        def align_span(span: Column) -> Column:
            return F.struct(
                *(
                    find_char_start(span[field]).alias(field)
                    for field in ("start", "end")
                )
            )

        return remove_byte_spans(data, F.transform(spans, align_span)).cast("string")

    return F.when(
        F.size(spans) > 0, let(encode_utf8(text), remove_aligned_spans)
    ).otherwise(text)


def _join(docs_df: DataFrame, results_df: DataFrame, how: str) -> DataFrame:
    condition = F.col("doc.doc_id").cast("bigint").eqNullSafe(
        F.col("result.doc_id")
    ) & (F.xxhash64("doc.text") == F.col("result.text_hash"))
    # Results grow with the corpus, so they are never broadcast. A hash join avoids sorting texts.
    return docs_df.alias("doc").join(
        results_df.alias("result").hint("shuffle_hash"), condition, how
    )
