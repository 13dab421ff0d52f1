"""Per-task routines for repeated substring detection: seed sampling and suffix array scanning.

A *window* is a substring of the minimum repeat length. Its *seed* (minimizer) is the shorter,
fixed-length substring with the smallest fingerprint. Equal windows have equal seeds, and
adjacent windows usually share a seed, in which case they form a *run*.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from tillhouse.llm.arrays import (
    get_lengths,
    lengths_to_offsets,
    expand_ranges,
    find_run_starts,
)

# Sentinel for the preceding byte: the suffix has none, or it differs within an interval.
DIVERSE = -1

_BASE = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """Per-run arrays: text index, first window offset, window count, seed and seed occurrences.

    ``approach`` is a hash of the seed's left context, or zero if unknown. If all runs of a seed
    have the same left context, none of their windows can start a maximal repeat.
    """

    text: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    seed: np.ndarray
    places: np.ndarray
    approach: np.ndarray


class Piece(NamedTuple):
    """A text segment that occurs ``copies`` times. Its first ``starts`` suffixes are indexed."""

    text: bytes
    starts: int
    before: int
    copies: int


class Fingerprinter:
    """Computes polynomial hashes of arbitrary substrings of the most recently loaded bytes."""

    def __init__(self) -> None:
        self._powers = self._inverses = self._sums = np.zeros(0, np.uint64)

    def load(self, data: bytes) -> None:
        if len(data) >= len(self._powers):
            self._powers, self._inverses = (
                np.cumprod(np.full(len(data) * 9 // 8 + 1, factor, np.uint64))
                for factor in (_BASE, pow(_BASE, -1, 1 << 64))
            )
            self._powers *= np.uint64(_BASE)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            self._powers[: len(data)] * np.frombuffer(data, np.uint8),
            out=self._sums[1:],
        )

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


def find_seed_runs(
    texts: list[bytes],
    window_size: int,
    seed_length: int,
    block_size: int,
    hasher: Fingerprinter,
) -> Runs:
    """Group all windows into runs, split at block boundaries. Each text must contain a window."""
    text_offsets = lengths_to_offsets(get_lengths(texts))
    total_bytes = int(text_offsets[-1])
    hasher.load(b"".join(texts))
    seed_hashes = hasher.between(
        slice(total_bytes - seed_length + 1), slice(seed_length, None)
    )
    minimizer_pos = _sliding_argmin(seed_hashes, window_size - seed_length + 1)

    ends = text_offsets[1:] - window_size + 1
    n_blocks = -((text_offsets[:-1] - ends) // block_size)
    block_starts = (
        np.repeat(text_offsets[:-1], n_blocks)
        + expand_ranges(np.zeros_like(n_blocks), n_blocks) * block_size
    )
    is_boundary = np.zeros(len(minimizer_pos) + 1, bool)
    is_boundary[find_run_starts(minimizer_pos)] = is_boundary[block_starts] = (
        is_boundary[ends]
    ) = True
    boundaries = np.flatnonzero(is_boundary)
    run_starts = boundaries[:-1]
    window_counts = np.diff(boundaries)
    text_ids = np.searchsorted(text_offsets, run_starts, side="right") - 1
    is_valid = run_starts < ends[text_ids]
    run_starts = run_starts[is_valid]
    window_counts = window_counts[is_valid]
    text_ids = text_ids[is_valid]

    seed_pos = minimizer_pos[run_starts]
    run_offsets = run_starts - text_offsets[text_ids]
    seeds = seed_hashes[seed_pos]
    is_block_start = run_offsets % block_size == 0
    seed_distances = (seed_pos - run_starts).astype(np.uint64)
    prefix_hashes = (
        hasher.between(np.maximum(run_starts - 1, 0), seed_pos) + seed_distances
    )
    context_hashes = np.where(
        is_block_start, 0, prefix_hashes * np.uint64(_BASE) ^ np.roll(seeds, 1)
    )
    # In periodic text, consecutive runs share a seed. Merge each such series into at most three runs.
    is_group_start = is_block_start | (seeds != np.roll(seeds, 1))
    is_group_start |= find_core_boundaries(
        is_group_start,
        run_starts,
        run_starts + window_counts,
        window_size - seed_length,
    )
    group_starts = np.flatnonzero(is_group_start)
    seed_counts = np.diff(group_starts, append=len(seeds))
    return Runs(
        text_ids[group_starts],
        run_offsets[group_starts],
        np.add.reduceat(window_counts, group_starts),
        seeds[group_starts].view(np.int64),
        seed_counts,
        np.where(seed_counts > 1, 0, context_hashes[group_starts]).view(np.int64),
    )


def find_core_boundaries(
    is_series_start: np.ndarray, starts: np.ndarray, ends: np.ndarray, margin: int
) -> np.ndarray:
    """Return a mask of the runs where the core of each same-seed series starts or ends.

    Only the ``margin`` windows at either end extend past the series' seeds into the surrounding
    text. The cores of a passage therefore match across many texts and can be deduplicated.
    """
    series_ids = np.cumsum(is_series_start) - 1
    series_starts = starts[is_series_start][series_ids]
    series_ends = ends[np.roll(is_series_start, -1)][series_ids]
    is_core = (starts >= series_starts + margin) & (ends <= series_ends - margin)
    return is_core != np.roll(is_core, 1)


def find_repeats(
    pieces: list[Piece], window_size: int, include_nested: bool, hasher: Fingerprinter
) -> Iterator[tuple[int, int, int, bytes]]:
    """Yield the piece index, start, length and group digest of each maximal repeat occurrence.

    Unless ``include_nested`` is set, only the longest repeat at each start is yielded.
    """
    for bucket in _group_suffixes_by_prefix(pieces, window_size, hasher):
        # Add a duplicated piece twice so that it forms an interval with itself.
        suffixes = sorted(
            (pieces[piece_id].text[start:], copy_id, piece_id, start, prev_byte)
            for piece_id, start, prev_byte in bucket
            for copy_id in range(min(pieces[piece_id].copies, 2))
        )
        texts, copy_ids, piece_ids, starts, prev_bytes = zip(*suffixes)
        lcp = [*map(common_prefix, texts, texts[1:]), 0]
        pending, next_index = [], 0
        for length, first, last in maximal_intervals(lcp, prev_bytes, window_size):
            members = range(first, last + 1)
            if not include_nested:
                pending.extend(range(next_index, last + 1))
                members, next_index = [], last + 1
                while pending and pending[-1] >= first:
                    members.append(pending.pop())
            digest = xxhash.xxh3_128_digest(texts[first][:length])
            yield from (
                (piece_ids[i], starts[i], length, digest)
                for i in members
                if not copy_ids[i]
            )


def maximal_intervals(
    lcp: Sequence[int], prev_bytes: Sequence[int], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up (Abouelhoda et al., 2004).

    ``lcp[i]`` is the longest common prefix length of sorted suffixes i and i + 1, and
    ``prev_bytes[i]`` is the byte before suffix i. Each interval is a right-maximal repeat, and is
    maximal if its preceding bytes differ. Yields the length and the first and last suffix index
    of each maximal interval.
    """
    stack = [(0, 0, DIVERSE)]
    for last, depth in enumerate(lcp):
        first, prev_byte = last, prev_bytes[last]
        while stack and depth <= stack[-1][0]:
            length, first, interval_prev_byte = stack.pop()
            prev_byte = prev_byte if prev_byte == interval_prev_byte else DIVERSE
            if length > depth and length >= min_length and prev_byte == DIVERSE:
                yield length, first, last
        stack.append((depth, first, prev_byte))


def common_prefix(a: bytes, b: bytes) -> int:
    if b.startswith(a):
        return len(a)
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8


def _group_suffixes_by_prefix(
    pieces: list[Piece], window_size: int, hasher: Fingerprinter
) -> Iterator[list[list[int]]]:
    """Bucket suffixes by their first window, as lists of [piece index, start, preceding byte].

    Each bucket is a top-level suffix array interval and can be sorted independently. Buckets whose
    suffixes all have the same preceding byte contain no maximal repeat and are skipped.
    """
    prefixes = [piece.text[: piece.starts + window_size - 1] for piece in pieces]
    _, counts, piece_prev_bytes, copies = zip(*pieces)
    counts = np.array(counts)
    offsets = lengths_to_offsets(get_lengths(prefixes))
    data = b"".join(prefixes)
    positions = expand_ranges(offsets[:-1], counts)
    piece_ids = np.repeat(np.arange(len(pieces)), counts)
    prev_bytes = np.frombuffer(data, np.uint8)[positions - 1].astype(np.int64)
    prev_bytes[lengths_to_offsets(counts)[:-1]] = piece_prev_bytes
    hasher.load(data)
    fingerprints = hasher.between(positions, positions + window_size)

    order = np.argsort(fingerprints)
    bucket_starts = find_run_starts(fingerprints[order])
    positions = positions[order]
    piece_ids = piece_ids[order]
    prev_bytes = prev_bytes[order]
    min_prev = np.minimum.reduceat(prev_bytes, bucket_starts)
    max_prev = np.maximum.reduceat(prev_bytes, bucket_starts)
    is_repeated = np.add.reduceat(np.array(copies)[piece_ids], bucket_starts) > 1
    is_candidate = is_repeated & ((min_prev != max_prev) | (min_prev == DIVERSE))
    suffixes = np.stack([piece_ids, positions - offsets[piece_ids], prev_bytes], axis=1)
    for start, end in zip(
        bucket_starts[is_candidate],
        np.append(bucket_starts[1:], len(order))[is_candidate],
    ):
        yield suffixes[start:end].tolist()


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each sliding window, comparing the upper 32 bits."""
    index_mask = np.uint64(0xFFFFFFFF)
    minima = values & ~index_mask | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & index_mask).view(np.int64)
