"""Vectorized helpers for processing a partition's texts in chunks of a few megabytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_CHUNK_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Flattened words of a batch of texts. Text i spans word indices ``bounds[i]:bounds[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray
    origins: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def byte_range(
        self, text_index: int, start_word: int, end_word: int
    ) -> tuple[int, int]:
        """Return the byte offsets of words ``[start_word, end_word)`` within the given text."""
        word_offset = self.bounds[text_index]
        byte_offset = self.origins[text_index]
        start = self.edges[word_offset + start_word, 0]
        stop = self.edges[word_offset + end_word - 1, 1]
        return int(start - byte_offset), int(stop - byte_offset)


def split_words(
    texts: list[bytes], separators: bytes, fold_case: bool = False
) -> TokenizedTexts:
    """Split on runs of ``separators``, which must include space. ``fold_case`` lowercases ASCII."""
    translation = bytes.maketrans(separators, b" " * len(separators))
    joined = b" ".join([b"", *texts, b""]).translate(
        translation.lower() if fold_case else translation
    )
    is_word_byte = np.frombuffer(joined, np.uint8) != ord(" ")
    word_spans = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]).reshape(-1, 2)
    buffers = [
        lengths_to_offsets(word_spans[:, 1] - word_spans[:, 0]),
        joined.translate(None, b" "),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_spans), [None, *map(pa.py_buffer, buffers)]
    ).dictionary_encode()
    text_offsets = lengths_to_offsets(get_lengths(texts) + 1)
    bounds = np.searchsorted(word_spans[:, 0], text_offsets)
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), bounds, word_spans, text_offsets
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield slices of about ``max_bytes`` with their ``text`` column as bytes (empty for null)."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // max_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(sizes))):
            chunk = batch.slice(start, length)
            yield chunk, chunk["text"].cast(pa.large_binary()).fill_null(
                b""
            ).to_pylist()


def get_lengths(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integers in the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = find_run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))
