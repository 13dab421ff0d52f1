"""Detect and remove benchmark passages that have leaked into training text.

Each task streams its documents' words through a suffix automaton of the benchmark items, so the
corpus is not shuffled. Words are runs of letters, digits and non-ASCII characters, with A-Z
lowercased.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillhouse.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    iter_text_chunks,
)
from tillhouse.llm.documents import (
    KEY_COLUMNS,
    join_results,
    select_with_key,
    remove_text_spans,
    encode_utf8,
)
from tillhouse.llm.storage import settle
from tillhouse.llm.suffix_automaton import SuffixAutomaton

_MATCH_RESULT_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, longest_match: bigint, item_ids: array<string>, "
    "spans: array<struct<start: bigint, end: bigint, first_word: bigint, end_word: bigint>>>"
)
_ITEMS_TYPE = "array<struct<name: string, text: binary>>"
# A task's last shard is rarely full but still costs a full scan, so each task writes many shards.
_SHARDS_PER_TASK = 16

BenchmarkItem = tuple[str | None, bytes]
# The shard ID and the path of the file in shared storage that contains the shard.
BenchmarkShard = tuple[int, str]


@dataclass(frozen=True)
class OverlapConfig:
    """Thresholds and memory limit for benchmark overlap detection.

    A match must span at least ``min_words`` words or an entire item. A document is contaminated
    if matches cover at least ``min_percent`` percent of its words. Each automaton holds at most
    ``automaton_bytes`` of benchmark items, or a single item, and uses about 100 times that in
    memory. Each additional automaton requires another scan of the documents.
    """

    min_words: int = 13
    min_percent: int = 5
    automaton_bytes: int = 2 << 20


def decontaminate(
    docs_df: DataFrame, benchmark_df: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Match each document's full ``text`` against the benchmark items (``item_id``, ``text``).

    Adds ``n_words``; ``n_hit``, the number of matched words; ``longest_match``, in words;
    ``item_ids``, sorted as strings; ``spans``, the matched byte and word ranges; ``contaminated``;
    and ``clean_text``, the text with the spans removed.

    Each row is evaluated independently. Input columns are preserved, except that added columns
    overwrite those with the same name. A null text or item has no words and matches nothing. All
    items that share a matched passage are listed, with IDs deduplicated. An item with a null ID
    can match but is not listed.
    """
    shards = iter(_write_benchmark_shards(benchmark_df, config.automaton_bytes))
    first_shard = next(shards, None)
    null_results = F.lit(None).cast(f"array<{_MATCH_RESULT_TYPE}>")
    other_match_dfs = [
        settle(
            select_with_key(docs_df)
            .select(
                *KEY_COLUMNS,
                _scan(shard, config.min_words, F.col("text"), null_results).alias(
                    "found"
                ),
            )
            .where("found.n_hit > 0")
        )
        for shard in shards
    ]
    # Stage the other shards' results in the column that the merged spans will overwrite.
    if other_match_dfs:
        grouped_matches = reduce(DataFrame.union, other_match_dfs).groupBy(*KEY_COLUMNS)
        docs_df = join_results(
            docs_df, grouped_matches.agg(F.collect_set("found").alias("spans"))
        )
    else:
        docs_df = docs_df.withColumn("spans", null_results)
    scanned_df = docs_df.withColumn(
        "spans", _scan(first_shard, config.min_words, F.col("text"), docs_df.spans)
    )
    fields = DataType.fromDDL(_MATCH_RESULT_TYPE).names
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    return scanned_df.withColumns(
        {name: F.col("spans")[name] for name in fields}
    ).withColumns(
        {
            "contaminated": (n_hit > 0) & (100 * n_hit >= config.min_percent * n_words),
            "clean_text": remove_text_spans(F.col("text"), F.col("spans")),
        }
    )


class _Matcher:
    def __init__(self, items: list[BenchmarkItem], window: int) -> None:
        words = split_words(
            [text for _, text in items], ASCII_NON_ALPHANUMERIC, fold_case=True
        )
        sequences = (
            codes.tolist() for codes in np.split(words.codes, words.bounds[1:-1])
        )
        encoded_items = [
            (item_id, codes) for (item_id, _), codes in zip(items, sequences) if codes
        ]
        self._vocabulary = words.vocabulary
        self._automaton = SuffixAutomaton(encoded_items, window)
        self._shortest = min([window, *(len(codes) for _, codes in encoded_items)])

    def findings(
        self, texts: list[bytes], prior_results: list[list[dict] | None]
    ) -> Iterator[dict]:
        words = split_words(texts, ASCII_NON_ALPHANUMERIC, fold_case=True)
        runs_by_row = self._known_stretches(words)
        for row, n_words in enumerate(words.counts.tolist()):
            match_spans = []
            item_ids = set()
            longest_match = 0
            for offset, tokens in runs_by_row.get(row, ()):
                for match in self._automaton.matches(tokens.tolist()):
                    match_spans.append(
                        (offset + match.end - match.length, offset + match.end)
                    )
                    item_ids |= match.items
                    longest_match = max(longest_match, match.longest)
            for result in prior_results[row] or ():
                match_spans += [
                    (span["first_word"], span["end_word"]) for span in result["spans"]
                ]
                item_ids.update(result["item_ids"])
                longest_match = max(longest_match, result["longest_match"])
            merged_spans = _merge_spans(match_spans)
            yield {
                "n_words": n_words,
                "n_hit": sum(end - start for start, end in merged_spans),
                "longest_match": longest_match,
                "item_ids": sorted(item_ids - {None}),
                "spans": [
                    (*words.byte_range(row, *span), *span) for span in merged_spans
                ],
            }

    def _known_stretches(
        self, words: TokenizedTexts
    ) -> dict[int, list[tuple[int, np.ndarray]]]:
        """Return each text's in-vocabulary runs that are long enough to match, with word offsets.

        An out-of-vocabulary word resets the automaton to its root, so no matches are missed.
        """
        vocab_indices = (
            pc.index_in(words.vocabulary, self._vocabulary).fill_null(-1).to_numpy()
        )
        tokens = np.insert(vocab_indices[words.codes], words.bounds, -1)
        text_offsets = words.bounds + np.arange(1, len(words.bounds) + 1)
        breaks = np.flatnonzero(tokens < 0)
        candidate_runs = np.flatnonzero(np.diff(breaks) > self._shortest)
        starts = breaks[candidate_runs] + 1
        ends = breaks[candidate_runs + 1]
        rows = np.searchsorted(text_offsets, starts, side="right") - 1
        runs_by_row = defaultdict(list)
        run_columns = [rows, starts - text_offsets[rows], starts, ends]
        for row, offset, start, end in np.stack(run_columns, axis=1).tolist():
            runs_by_row[row].append((offset, tokens[start:end]))
        return runs_by_row


def _scan(
    shard: BenchmarkShard | None, window: int, text: Column, prior_results: Column
) -> Column:
    """Match ``text`` against ``shard`` and merge the result with the ``prior_results`` array."""
    result_type = to_arrow_type(DataType.fromDDL(_MATCH_RESULT_TYPE))

    @F.arrow_udf(_MATCH_RESULT_TYPE)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _Matcher(_read_benchmark_shard(*shard) if shard else [], window)
        for columns in batches:
            results = []
            for chunk, texts in iter_text_chunks(
                [pa.record_batch([*columns], ["text", "earlier"])]
            ):
                results += matcher.findings(texts, chunk["earlier"].to_pylist())
            yield pa.array(results, result_type)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    return scan.asNondeterministic()(text, prior_results)


def _write_benchmark_shards(
    benchmark_df: DataFrame, max_bytes: int
) -> list[BenchmarkShard]:
    """Write the benchmark items to shared storage, with one row per size-limited shard."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), encode_utf8("text").alias("text")
    )
    (total_bytes,) = items_df.agg(F.zeroifnull(F.sum(F.length("text") + 1))).first()
    partitioned_df = items_df.repartition(
        total_bytes // (_SHARDS_PER_TASK * max_bytes) + 1
    )
    shards_df = partitioned_df.mapInArrow(
        partial(_batch_items, max_bytes), f"items {_ITEMS_TYPE}"
    )
    stored_df = settle(shards_df.withColumn("portion", F.monotonically_increasing_id()))
    return sorted(
        map(tuple, stored_df.select("portion", F.input_file_name()).collect())
    )


def _batch_items(
    max_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items_type = pa.list_(pa.struct({"name": pa.string(), "text": pa.binary()}))
    items, shard_bytes = [], 0
    for chunk, texts in iter_text_chunks(batches):
        for item_id, text in zip(chunk["item_id"].to_pylist(), texts):
            if items and shard_bytes + len(text) >= max_bytes:
                yield pa.record_batch({"items": pa.array([items], items_type)})
                items, shard_bytes = [], 0
            items.append((item_id, text))
            shard_bytes += len(text) + 1
    if items:
        yield pa.record_batch({"items": pa.array([items], items_type)})


def _read_benchmark_shard(shard_id: int, path: str) -> list[BenchmarkItem]:
    (items,) = pq.read_table(path, filters=[("portion", "=", shard_id)])[
        "items"
    ].to_pylist()
    return [(item["name"], item["text"]) for item in items]


def _merge_spans(spans: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
