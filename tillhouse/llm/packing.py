"""Pack documents into training sequences, grouping similar documents by BM25 score.

Related documents distract a model less than random ones do (Zhao et al., 2024). Documents are
partitioned into size-bounded shards by vocabulary similarity. Each shard builds an inverted index
over its documents' tokens, weighted by corpus-wide statistics. Each context window starts with a
seed document and is filled with the best-matching unused documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    expand_ranges,
    count_values,
    iter_text_chunks,
)
from tillhouse.llm.documents import KEY_COLUMNS, select_with_key
from tillhouse.llm.storage import settle
from tillhouse.llm.tokenization import TokenEncoder
from tillhouse.operators.frames import small_frame

# Standard BM25 parameters: term frequency saturation (k1) and length normalization (b).
_K1, _B = 1.2, 0.75
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SEQUENCE_BITS = 32

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, token_ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    ``window`` is the sequence length in tokens, and ``end_id`` is the end-of-document token.
    ``shard_tokens`` is the approximate shard size. ``query_terms`` is the number of top-weighted
    terms of a seed document used as its BM25 query.
    """

    window: int = 4096
    end_id: int = 2
    shard_tokens: int = 2 << 20
    query_terms: int = 32


class CorpusStatistics(NamedTuple):
    idf: np.ndarray
    mean_length: float


class InvertedIndex:
    """BM25 inverted index over the documents of one shard."""

    def __init__(self, docs: list[np.ndarray], corpus_stats: CorpusStatistics) -> None:
        lengths = get_lengths(docs)
        doc_indices, terms, term_freqs = _term_counts(np.concatenate(docs), lengths)
        length_norm = _K1 * (1 - _B + _B * lengths / corpus_stats.mean_length)
        weights = (
            corpus_stats.idf[terms]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm[doc_indices])
        )
        self._size = len(docs)
        self._listed = np.bincount(terms)
        # A term that occurs in only one document cannot match another, so its query weight is zero.
        self._terms, self._worth = terms, weights * (self._listed[terms] > 1)
        self._of_document = lengths_to_offsets(np.bincount(doc_indices))
        term_order = np.argsort(terms, kind="stable")
        self._owners = doc_indices[term_order]
        self._weights = weights[term_order]
        self._of_term = lengths_to_offsets(self._listed)

    def scores(self, seed_idx: int, max_query_terms: int) -> np.ndarray:
        """Return each document's BM25 score for the top-weighted terms of document ``seed_idx``."""
        seed_slice = slice(*self._of_document[seed_idx : seed_idx + 2])
        query = self._terms[seed_slice]
        if len(query) > max_query_terms:
            query = query[
                np.argpartition(self._worth[seed_slice], -max_query_terms)[
                    -max_query_terms:
                ]
            ]
        postings = expand_ranges(self._of_term[query], self._listed[query])
        return np.bincount(self._owners[postings], self._weights[postings], self._size)


def pack_documents(
    docs: DataFrame, tokenizer_json: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per document piece.

    A piece covers ``length`` tokens from position ``start`` of a document with ``doc_tokens``
    tokens, and is placed at ``offset`` in sequence ``sequence_id``. ``token_ids`` stores them as
    little-endian 32-bit integers. A document that overflows a window continues as the seed of the
    next one, so only a shard's last sequence can be partial. Ranking ties go to the smaller id.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields
    only the end-of-document token. Other columns are ignored.
    """
    vocab_size = max(TokenEncoder(tokenizer_json).vocabulary_size, config.end_id + 1)
    id_type = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
    per_worker = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )
    encoded_df = settle(
        select_with_key(docs).mapInArrow(
            partial(_encode, per_worker, config.end_id, id_type),
            "doc_id bigint, text_hash bigint, tokens bigint, topic bigint, text binary",
        )
    )
    corpus_stats = _compute_corpus_statistics(encoded_df, vocab_size, id_type)

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, id_type, corpus_stats, config)

    return (
        _with_shard(encoded_df, config.shard_tokens)
        .groupBy("shard")
        .applyInArrow(pack, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Combine pieces into one row per sequence, with ``token_ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def fill_windows(
    lengths: list[int], index: InvertedIndex, config: PackingConfig
) -> Iterator[tuple[int, int, int, int, int]]:
    """Greedily pack a shard, yielding (document index, start, length, sequence, offset) per piece."""
    used = np.zeros(len(lengths), bool)
    doc_idx = seed_idx = sequence_idx = offset = 0
    scores = None
    for _ in lengths:
        if offset == 0:
            doc_idx = int(used.argmin())
        else:
            if scores is None:
                scores = np.where(used, -1, index.scores(seed_idx, config.query_terms))
            doc_idx = int(scores.argmax())
            scores[doc_idx] = -1
        used[doc_idx], start = True, 0
        while start < lengths[doc_idx]:
            if offset == 0:
                seed_idx, scores = doc_idx, None
            length = min(lengths[doc_idx] - start, config.window - offset)
            yield doc_idx, start, length, sequence_idx, offset
            n_filled, offset = divmod(offset + length, config.window)
            start = start + length
            sequence_idx = sequence_idx + n_filled


def _encode(
    per_worker: Broadcast,
    end_id: int,
    id_type: np.dtype,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with its token ids and add their single-value MinHash as ``topic``."""
    worker_cache = per_worker.value
    if "encoder" not in worker_cache:
        worker_cache["encoder"] = TokenEncoder(worker_cache["definition"])
    for chunk, texts in iter_text_chunks(batches):
        ids, offsets = worker_cache["encoder"].encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        encoded_docs = np.split(ids.astype(id_type), offsets[1:-1])
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in KEY_COLUMNS},
                "tokens": np.diff(offsets),
                "topic": np.minimum.reduceat(
                    (ids + 1) * _HASH_MULTIPLIER, offsets[:-1]
                ).astype(np.int64),
                "text": [doc.tobytes() for doc in encoded_docs],
            }
        )


def _term_counts(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of document index, term and term frequency, ordered by document."""
    id_bits = 8 * ids.itemsize
    doc_indices = np.arange(
        len(lengths), dtype=np.min_scalar_type(len(lengths) << id_bits)
    )
    pairs, term_freqs = count_values(np.repeat(doc_indices << id_bits, lengths) | ids)
    return (pairs >> id_bits).astype(np.int64), pairs.astype(ids.dtype), term_freqs


def _compute_corpus_statistics(
    encoded_df: DataFrame, vocab_size: int, id_type: np.dtype
) -> CorpusStatistics:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocab_size, np.int64)
        for chunk, buffers in iter_text_chunks(batches):
            ids = np.frombuffer(b"".join(buffers), id_type)
            _, terms, _ = _term_counts(ids, chunk["tokens"].to_numpy())
            doc_freqs += np.bincount(terms, minlength=vocab_size)
        terms = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"term": terms, "documents": doc_freqs[terms]})

    partial_counts_df = encoded_df.select("tokens", "text").mapInArrow(
        count_doc_freqs, "term bigint, documents bigint"
    )
    doc_freqs = np.zeros(vocab_size)
    for term, doc_freq in partial_counts_df.groupBy("term").sum("documents").collect():
        doc_freqs[term] = doc_freq
    n_docs, mean_length = encoded_df.agg(F.count("*"), F.avg("tokens")).first()
    return CorpusStatistics(
        np.log1p((n_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)), mean_length
    )


def _with_shard(encoded_df: DataFrame, shard_tokens: int) -> DataFrame:
    """Assign shards by cumulative token count over sorted topics; large topics span several shards.

    There is at most one topic per vocabulary token, which bounds the broadcast table of offsets.
    """
    topic_sizes = sorted(encoded_df.groupBy("topic").sum("tokens").collect())
    starts = lengths_to_offsets(np.array([size for _, size in topic_sizes])).tolist()
    topic_offsets_df = small_frame(
        encoded_df.sparkSession,
        [(*row, start) for row, start in zip(topic_sizes, starts)],
        "topic bigint, size bigint, start bigint",
    )
    position = F.col("start") + F.pmod(F.xxhash64(*KEY_COLUMNS), F.col("size"))
    shard = F.floor(position / shard_tokens).alias("shard")
    return encoded_df.join(F.broadcast(topic_offsets_df), "topic").select(
        shard, *KEY_COLUMNS, "text"
    )


def _pack_shard(
    shard: pa.Table,
    id_type: np.dtype,
    corpus_stats: CorpusStatistics,
    config: PackingConfig,
) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in KEY_COLUMNS])
    docs = [np.frombuffer(buffer, id_type) for buffer in shard["text"].to_pylist()]
    lengths = get_lengths(docs)
    pieces = list(
        fill_windows(lengths.tolist(), InvertedIndex(docs, corpus_stats), config)
    )
    doc_idx, start, length, sequence_idx, offset = np.array(pieces).T
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "doc_tokens": lengths[doc_idx],
            "sequence_id": shard["shard"][0].as_py() << _SEQUENCE_BITS | sequence_idx,
            "offset": offset,
            "token_ids": [
                docs[d][s : s + n].astype("<u4").tobytes() for d, s, n, _, _ in pieces
            ],
        }
    )
