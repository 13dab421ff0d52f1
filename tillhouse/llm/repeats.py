"""Exact substring deduplication using a sharded enhanced suffix array.

Suffixes are sharded by the seed of their first window (see :mod:`suffix_array`), so any LCP
interval that meets the minimum length falls in one shard. Shuffling all suffixes would move many
times the corpus size. Instead, seeds are counted first, and only runs whose seed recurs in different
contexts are shuffled, each with the bytes up to where its text stops having recurring seeds.

Skewed seeds that are too common for one task are deferred. The passages around them are extracted,
deduplicated and searched recursively with longer seeds, until the seed spans the whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import get_lengths, iter_text_chunks
from tillhouse.llm.documents import (
    KEY_COLUMNS,
    SPANS_TYPE,
    join_results,
    remove_byte_spans,
    select_with_key,
    remove_text_spans,
    encode_utf8,
)
from tillhouse.llm.storage import settle, checkpoint_with_metrics, stored_step
from tillhouse.llm.suffix_array import (
    DIVERSE,
    Fingerprinter,
    Piece,
    find_core_boundaries,
    find_repeats,
    find_seed_runs,
)

# Approximate lower bound on the byte length of fifty words, even when the words are short.
PASSAGE_BYTES = 200

_SEED_BATCH_BYTES = 1 << 17
_SCAN_BYTES = 1 << 20
_OUTPUT_ROWS = 4096
_MAX_CACHED_PIECES = 1 << 18


@dataclass(frozen=True)
class RepeatSearchConfig:
    """The minimum repeat length in bytes (``min_length``) and limits on the work per task.

    Texts are indexed in blocks of ``block_bytes`` start positions. A seed is too common if it has
    more than ``max_runs`` runs or its suffixes could exceed ``max_suffix_bytes``. These limits never
    change which bytes are detected as repeated. They only affect where a long repeat is split into
    overlapping parts: at block boundaries, and near the ends of an overly common passage.
    """

    min_length: int = 400
    block_bytes: int = 8192
    max_runs: int = 256
    max_suffix_bytes: int = 64 << 20

    @property
    def seed_lengths(self) -> list[int]:
        """Seed length for each search pass.

        The full window is used twice: to trim common passages exactly, and then to index them.
        """
        slacks = (self.min_length // 2, self.min_length // 16, 0, 0)
        return [self.min_length - slack for slack in slacks]


def maximal_repeats(
    docs: DataFrame,
    search: RepeatSearchConfig = RepeatSearchConfig(),
    nested: bool = True,
) -> DataFrame:
    """Return ``group_id``, ``length``, document key and ``start`` per maximal repeat occurrence.

    A maximal repeat is a UTF-8 byte string that occurs at least twice, within or across texts, and
    would lose an occurrence if extended in either direction. If ``nested`` is false, occurrences
    contained in another are dropped; with many near-duplicates they far outnumber the input bytes.

    Matches never cross text boundaries. Duplicate rows count as repeats, null texts are treated as
    empty, null ids are treated like any other id, and other columns are ignored.
    """
    texts_df = select_with_key(docs).select(
        F.struct(*KEY_COLUMNS).alias("origin"),
        encode_utf8("text").alias("text"),
        F.lit(1).cast("bigint").alias("copies"),
    )
    candidates_df = texts_df.filter(F.length("text") >= search.min_length)
    occurrences_df = _find_occurrences(
        candidates_df, search, search.seed_lengths, nested
    )
    return occurrences_df.select(
        F.lower(F.hex("group")).alias("group_id"), "length", "origin.*", "start"
    )


def remove_repeats(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Remove every occurrence of all :func:`maximal_repeats`, including the first.

    Adds ``spans`` (the merged byte ranges removed), ``kept_bytes`` (the exact remaining bytes) and
    ``clean_text`` (the same, but cut at character boundaries; null stays null). All rows and other
    columns are preserved. Existing columns with these names are overwritten.
    """
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE))
    annotated_df = join_results(docs, _covered_spans(docs, search)).withColumn(
        "spans", spans
    )
    return annotated_df.withColumns(
        {
            "kept_bytes": remove_byte_spans(encode_utf8("text"), F.col("spans")),
            "clean_text": remove_text_spans(F.col("text"), F.col("spans")),
        }
    )


def count_repeated_bytes(
    docs: DataFrame, search: RepeatSearchConfig = RepeatSearchConfig()
) -> DataFrame:
    """Return the key and ``n_repeated`` bytes of each document :func:`remove_repeats` would change."""
    n_repeated = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return _covered_spans(docs, search).select(
        *KEY_COLUMNS, n_repeated.alias("n_repeated")
    )


@stored_step
def _covered_spans(docs: DataFrame, search: RepeatSearchConfig) -> DataFrame:
    end = (F.col("start") + F.col("length")).alias("end")
    return (
        maximal_repeats(docs, search, nested=False)
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", end))).alias("parts"))
        .select(*KEY_COLUMNS, _merge_ranges(F.col("parts")).alias("spans"))
    )


def _find_occurrences(
    texts_df: DataFrame,
    search: RepeatSearchConfig,
    seed_lengths: list[int],
    nested: bool,
) -> DataFrame:
    """Return each repeat's ``start``, ``length`` and ``group`` for texts keyed by ``origin``."""
    seed_length, *remaining_lengths = seed_lengths
    origin_ddl = f"origin {texts_df.schema['origin'].dataType.simpleString()}"
    runs = texts_df.mapInArrow(
        partial(_find_runs, search, seed_length),
        f"{origin_ddl}, first bigint, windows bigint, seed bigint, approach bigint, "
        "recurs boolean, suffix_bytes bigint",
    )
    recurring_df = _recurring_runs(runs, search, may_defer=bool(remaining_lengths))
    piece_locations_df, metrics = checkpoint_with_metrics(
        texts_df.join(recurring_df.hint("shuffle_hash"), "origin").mapInArrow(
            partial(_extract_pieces, search, seed_length),
            f"{origin_ddl}, copies bigint, offset bigint, piece binary, seed bigint, starts int, "
            "before int, text binary",
        ),
        deferred=F.count_if(F.col("seed").isNull()),
    )
    pieces_df = piece_locations_df.groupBy("piece", "seed", "starts", "before").agg(
        F.first("text", ignorenulls=True).alias("text"), F.sum("copies").alias("copies")
    )
    partitioned_df = (
        pieces_df.dropna(subset="seed").repartition("seed").sortWithinPartitions("seed")
    )
    occurrences_df = partitioned_df.mapInArrow(
        partial(_scan_shard, search.min_length, nested),
        "origin binary, start bigint, length bigint, group binary",
    )
    occurrences_df = settle(
        occurrences_df if nested else _drop_nested_occurrences(occurrences_df)
    )
    if metrics["deferred"]:
        deferred_df = pieces_df.filter(F.col("seed").isNull())
        passages_df = settle(
            deferred_df.select(F.col("piece").alias("origin"), "text", "copies")
        )
        occurrences_df = occurrences_df.unionByName(
            settle(_find_occurrences(passages_df, search, remaining_lengths, nested))
        )
    result_df = piece_locations_df.join(
        occurrences_df.withColumnRenamed("origin", "piece"), "piece"
    ).select(
        "origin", (F.col("offset") + F.col("start")).alias("start"), "length", "group"
    )
    return result_df if nested else _drop_nested_occurrences(result_df)


def _find_runs(
    search: RepeatSearchConfig, seed_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fingerprinter = Fingerprinter()
    block_bytes = search.block_bytes
    for chunk, offset, texts in _iter_text_sections(search, batches):
        runs = find_seed_runs(
            texts, search.min_length, seed_length, block_bytes, fingerprinter
        )
        to_block_end = block_bytes - runs.first % block_bytes + search.min_length
        max_suffix_length = np.minimum(
            get_lengths(texts)[runs.text] - runs.first, to_block_end
        )
        yield pa.record_batch(
            {
                "origin": chunk["origin"].take(runs.text),
                "first": offset + runs.first,
                "windows": runs.windows,
                "seed": runs.seed,
                "approach": runs.approach,
                "recurs": runs.places * chunk["copies"].to_numpy()[runs.text] > 1,
                "suffix_bytes": runs.places * max_suffix_length,
            }
        )


def _iter_text_sections(
    search: RepeatSearchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, int, list[bytes]]]:
    """Yield (row metadata, byte offset, text slices), reading long texts a few blocks at a time."""
    step = search.block_bytes * max(_SEED_BATCH_BYTES // search.block_bytes, 1)
    for chunk, texts in iter_text_chunks(batches, _SEED_BATCH_BYTES):
        metadata = chunk.drop_columns("text")
        n_windows = get_lengths(texts) - search.min_length + 1
        for offset in range(0, n_windows.max(), step):
            row_indices, end = (
                np.flatnonzero(n_windows > offset),
                offset + step + search.min_length - 1,
            )
            yield metadata.take(row_indices), offset, [
                texts[i][offset:end] for i in row_indices
            ]


@stored_step
def _recurring_runs(
    runs: DataFrame, search: RepeatSearchConfig, may_defer: bool
) -> DataFrame:
    """Collect each text's ``runs`` whose seed recurs, with ``diverse`` and ``common`` flags."""
    is_too_common = (F.count("*") > search.max_runs) | (
        F.sum("suffix_bytes") > search.max_suffix_bytes
    )
    runs = settle(runs)
    seeds_df = runs.groupBy("seed").agg(
        ((F.count("*") > 1) | F.max("recurs")).alias("recurs"),
        ((F.min("approach") != F.max("approach")) | (F.min("approach") == 0)).alias(
            "diverse"
        ),
        (is_too_common & F.lit(may_defer)).alias("common"),
    )
    run = F.struct("first", "windows", "seed", "diverse", "common")
    flagged_df = runs.join(settle(seeds_df.filter("recurs").drop("recurs")), "seed")
    return flagged_df.groupBy("origin").agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )


def _extract_pieces(
    search: RepeatSearchConfig, seed_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per piece occurrence, omitting the bytes if this task recently emitted them."""
    seen: set[bytes] = set()
    column_types = (
        pa.int64(),
        pa.binary(),
        pa.int64(),
        pa.int32(),
        pa.int32(),
        pa.binary(),
    )

    def iter_piece_rows(chunk: pa.RecordBatch, texts: list[bytes]) -> Iterator[tuple]:
        bounds = _piece_bounds(search, seed_length, chunk["runs"])
        for row_idx, start, end, seed, n_suffixes, is_chain_start in bounds:
            text = texts[row_idx][start:end]
            prev_byte = DIVERSE if is_chain_start else texts[row_idx][start - 1]
            piece_hash = xxhash.xxh3_128_digest(
                text, seed=n_suffixes << 9 | prev_byte + 1
            )
            yield row_idx, start, piece_hash, seed, n_suffixes, prev_byte, (
                None if piece_hash in seen else text
            )
            if len(seen) == _MAX_CACHED_PIECES:
                seen.clear()
            seen.add(piece_hash)

    for chunk, texts in iter_text_chunks(batches):
        for row_indices, *columns in _to_column_batches(iter_piece_rows(chunk, texts)):
            metadata = chunk.select(["origin", "copies"]).take(list(row_indices))
            yield pa.record_batch(
                [*metadata.columns, *map(pa.array, columns, column_types)],
                [
                    "origin",
                    "copies",
                    "offset",
                    "piece",
                    "seed",
                    "starts",
                    "before",
                    "text",
                ],
            )


def _piece_bounds(
    search: RepeatSearchConfig, seed_length: int, runs: pa.ListArray
) -> Iterator[tuple]:
    """Return (row index, start, end, seed, suffix count, chain start flag) for each piece.

    A chain is a series of adjacent runs within a block that share the same ``common`` flag. The
    core and edges of a common chain become pieces with a null seed. In other chains, a piece
    extends from each run that could start a repeat to the end of the chain.
    """
    row_idx = runs.value_parent_indices().to_numpy()
    start, n_windows, seed, is_diverse, is_common = map(
        np.asarray, runs.flatten().flatten()
    )
    end = start + n_windows
    slack = search.min_length - seed_length
    is_chain_start = start % search.block_bytes == 0
    is_chain_start[:1] = True
    is_chain_start[1:] |= (
        (row_idx[1:] != row_idx[:-1])
        | (start[1:] != end[:-1])
        | (is_common[1:] != is_common[:-1])
    )
    is_chain_start |= is_common & find_core_boundaries(
        is_chain_start, start, end, slack
    )
    chain_end = (
        end[np.roll(is_chain_start, -1)][np.cumsum(is_chain_start) - 1]
        + search.min_length
        - 1
    )
    is_piece_start = is_chain_start | is_diverse & ~is_common
    columns = (
        row_idx,
        start,
        chain_end,
        np.where(is_common, None, seed),
        n_windows * ~is_common,
        is_chain_start,
    )
    return zip(*(column[is_piece_start].tolist() for column in columns))


def _scan_shard(
    window: int, nested: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fingerprinter = Fingerprinter()
    for rows in _batch_by_seed(batches):
        piece_hashes = pa.array([row["piece"] for row in rows])
        pieces = [Piece(*itemgetter(*Piece._fields)(row)) for row in rows]
        for piece_indices, *columns in _to_column_batches(
            find_repeats(pieces, window, nested, fingerprinter)
        ):
            yield pa.record_batch(
                [piece_hashes.take(list(piece_indices)), *map(pa.array, columns)],
                ["origin", "start", "length", "group"],
            )


def _batch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Yield pieces in batches of about ``_SCAN_BYTES``, never splitting a seed across batches."""
    buffer, buffer_bytes = [], 0
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, group in groupby(rows, itemgetter("seed")):
        for row in group:
            buffer.append(row)
            buffer_bytes += len(row["text"])
        if buffer_bytes >= _SCAN_BYTES:
            yield buffer
            buffer, buffer_bytes = [], 0
    if buffer:
        yield buffer


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[Iterator[tuple]]:
    while batch := list(islice(rows, _OUTPUT_ROWS)):
        yield zip(*batch)


def _drop_nested_occurrences(occurrences_df: DataFrame) -> DataFrame:
    """Drop occurrences that are fully contained in another occurrence."""
    end = F.col("start") + F.col("length")
    window_spec = Window.partitionBy("origin").orderBy("start", F.desc("length"))
    max_prev_end = F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences_df.withColumn("reached", max_prev_end)
        .filter(end > F.zeroifnull("reached"))
        .drop("reached")
    )


def _merge_ranges(spans: Column) -> Column:
    """Merge overlapping or adjacent ranges. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left["end"] < right["start"], F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.arrays_zip(first_spans["start"], last_spans["end"]).cast(SPANS_TYPE)
