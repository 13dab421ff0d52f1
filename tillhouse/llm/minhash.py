"""Circulant MinHash (Li and Li, 2022), which computes a full signature from two permutations.

The first permutation removes any structure in the input set. Signature value k is the minimum over
the set's members of the second permutation, circularly shifted by k positions. All shifts for one
member are adjacent in memory, so a signature costs one contiguous read per shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    WHITESPACE,
    find_run_starts,
    split_words,
    iter_text_chunks,
)
from tillhouse.llm.documents import KEY_COLUMNS, select_with_key

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class MinHashConfig:
    """Shingling and LSH parameters. A signature has ``bands`` bands of ``rows`` values each.

    With the defaults, two sets with Jaccard similarity 0.8 have about a 1 in 20 million chance of
    sharing no band.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 4
    universe_bits: int = 20
    seed: int = 1


class CirculantHasher:
    def __init__(self, config: MinHashConfig) -> None:
        rng = np.random.default_rng(config.seed)
        universe_size = 1 << config.universe_bits
        num_hashes = config.bands * config.rows
        self.initial, self.shifted = (
            rng.permutation(universe_size).astype(np.int32) for _ in range(2)
        )
        wrapped = np.concatenate([self.shifted[-num_hashes:], self.shifted])
        self._before = sliding_window_view(wrapped, num_hashes)
        self._spare_bits = np.uint64(64 - config.universe_bits)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a set of 64-bit shingle hashes, ordered by shift 1, 2, ..."""
        members = self.initial[(shingles >> self._spare_bits).view(np.int64)]
        batch_starts = range(0, len(members), _SHINGLE_BATCH_SIZE)
        minima = [
            self._before[members[i : i + _SHINGLE_BATCH_SIZE]].min(axis=0)
            for i in batch_starts
        ]
        return np.minimum.reduce(minima)[::-1]


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased shingles of ``width`` words.

    A non-empty text with fewer words produces a single shingle.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's :func:`shingle_set`."""
    words = split_words(texts, WHITESPACE, fold_case=True)
    vocabulary = words.vocabulary.to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    shingles = _hash_windows(word_hashes, min(width, len(word_hashes)))
    for start, count in zip(words.bounds.tolist(), words.counts.tolist()):
        if count < width:
            yield _hash_windows(word_hashes[start : start + count], count)
        else:
            doc_shingles = np.sort(shingles[start : start + count - width + 1])
            yield doc_shingles[find_run_starts(doc_shingles)]


def compute_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``set_digest`` and ``buckets`` (one hash per band)."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = None
        coefficients = np.random.default_rng(config.seed).integers(
            1 << 62, size=(config.bands, config.rows)
        )
        for chunk, texts in iter_text_chunks(batches):
            hasher = hasher or CirculantHasher(config)
            shingle_sets = list(shingle_hashes(texts, config.shingle_words))
            buckets = [
                (
                    (
                        hasher.signature(shingles).reshape(coefficients.shape)
                        * coefficients
                    ).sum(axis=1)
                    if len(shingles)
                    else None
                )
                for shingles in shingle_sets
            ]
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in KEY_COLUMNS},
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )

    return select_with_key(docs).mapInArrow(
        hash_batches,
        "doc_id bigint, text_hash bigint, n_shingles bigint, set_digest binary, "
        "buckets array<bigint>",
    )


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = len(hashes) - width + 1 if width else 0
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined ^= combined >> np.uint64(29)
        combined = combined * _MULTIPLIER + hashes[offset : offset + num_windows]
    return combined
