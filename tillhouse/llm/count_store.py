"""A sharded count table with 64-bit keys, aggregated and joined in compressed blocks.

A language model needs several counts for every word of a corpus. One Spark row per count would
shuffle many times the corpus size, so each row holds all keys for one (text chunk, shard) pair.
Keys are deduplicated within a block and partitioned on their full value, so frequent phrases do
not cause skew.

An n-gram is an array column of 64-bit integers, the first of which is small. If all are below
``NUM_CODES`` and fit, they are bit-packed into the key. Such keys are close together and compress
well. Any other n-gram is keyed by its hash, and is stored in full during aggregation.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import lengths_to_offsets, find_run_starts

NGRAM_BLOCKS_SCHEMA = "shard int, keys binary, grams binary, counts binary"
BLOCKS_SCHEMA = "shard int, keys binary, counts binary"
REQUESTS_SCHEMA = "shard int, keys binary, chunk bigint"
_RESPONSES_SCHEMA = "chunk bigint, shard int, found binary, counts binary"

_CODE_BITS = 19
NUM_CODES = 1 << _CODE_BITS
_HASHED_FLAG = np.uint64(1 << 63)

_HEADER = "<qq"
_FRAME_BYTES = 16 << 10
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def choose_shard_count(min_shards: int) -> int:
    """Return the smallest odd prime >= ``min_shards``, so every key bit affects the shard."""
    candidates = count(max(min_shards, 3))
    return next(
        n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def pack(numbers: np.ndarray) -> bytes:
    """Compress rows of non-negative integers, split into byte planes to group similar bytes.

    Short frames let the compressor adapt to each section of the data.
    """
    matrix = np.ascontiguousarray(np.atleast_2d(numbers), "<i8")
    widths = bytes(
        (row_max.bit_length() + 7) // 8
        for row_max in matrix.max(axis=1, initial=0).tolist()
    )
    rows = matrix.view(np.uint8).reshape(*matrix.shape, 8)
    planes = np.empty((sum(widths), matrix.shape[1]), np.uint8)
    np.concatenate([row[:, :width].T for row, width in zip(rows, widths)], out=planes)
    data, codec = planes.ravel(), pa.Codec("zstd")
    offsets = range(0, max(len(data), 1), _FRAME_BYTES)
    frames = (
        codec.compress(data[offset : offset + _FRAME_BYTES], asbytes=True)
        for offset in offsets
    )
    return b"".join([struct.pack(_HEADER, *matrix.shape), widths, *frames])


def unpack(block: bytes, narrow: bool = False) -> np.ndarray:
    """Decompress rows as int64 or, if ``narrow``, as the smallest unsigned dtype that fits."""
    (num_rows, num_cols), offset = struct.unpack_from(_HEADER, block), struct.calcsize(
        _HEADER
    )
    widths = block[offset : offset + num_rows]
    data = pa.decompress(block[offset + num_rows :], sum(widths) * num_cols, "zstd")
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), num_cols))
    dtype = np.min_scalar_type(256 ** max(widths) - 1) if narrow else np.dtype(np.int64)
    matrix = np.zeros((num_rows, num_cols, dtype.itemsize), np.uint8)
    for row, width in zip(matrix, widths):
        for byte_index in range(width):
            row[:, byte_index] = next(planes)
    return matrix.view(dtype.newbyteorder("<")).reshape(num_rows, num_cols)


def pack_hashes(hashes: np.ndarray) -> bytes:
    """:func:`pack` rows of codes and hashes, dictionary-encoding the incompressible hashes."""
    encoded = hashes.astype(np.int64)
    is_hash = hashes >= NUM_CODES
    dictionary, indices = np.unique(hashes[is_hash], return_inverse=True)
    encoded[is_hash] = NUM_CODES + indices
    return (
        struct.pack("<q", len(dictionary))
        + dictionary.astype("<u8").tobytes()
        + pack(encoded)
    )


def unpack_hashes(block: bytes) -> np.ndarray:
    (dictionary_size,) = struct.unpack_from("<q", block)
    encoded = unpack(block[8 + 8 * dictionary_size :])
    hashes = encoded.view(np.uint64)
    is_hash = encoded >= NUM_CODES
    hashes[is_hash] = np.frombuffer(block, "<u8", dictionary_size, 8)[
        encoded[is_hash] - NUM_CODES
    ]
    return hashes


def extend(keys: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Return the key of each n-gram after appending the corresponding element of ``numbers``."""
    extended = keys << _CODE_BITS
    extended |= numbers
    overflow = np.flatnonzero(
        (keys >= _HASHED_FLAG >> _CODE_BITS) | (numbers >= NUM_CODES)
    )
    extended[overflow] = _mix(_mix(keys[overflow]) ^ numbers[overflow]) | _HASHED_FLAG
    return extended


def _mix(numbers: np.ndarray) -> np.ndarray:
    for multiplier in _MULTIPLIERS:
        numbers = numbers * multiplier
        numbers ^= numbers >> 32
    return numbers


def compute_ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Compute n-gram keys. The leading value is made nonzero to distinguish n-gram lengths."""
    first, *rest = np.atleast_2d(ngrams)
    return reduce(extend, rest, first + 1)


def partition_by_shard(
    keys: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard with the indices of the ``keys`` assigned to it."""
    shard_ids = (keys - keys // num_shards * num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    offsets = lengths_to_offsets(np.bincount(shard_ids))
    for shard in np.flatnonzero(np.diff(offsets)):
        yield int(shard), order[offsets[shard] : offsets[shard + 1]]


def to_blocks(
    keys: np.ndarray, num_shards: int, counts: np.ndarray | None = None
) -> pa.RecordBatch:
    """Partition sorted, distinct ``keys`` and their ``counts`` columns into one block per shard."""
    partitions = dict(partition_by_shard(keys, num_shards))
    columns = {
        "shard": pa.array(list(partitions), pa.int32()),
        "keys": pa.array(
            [_pack_keys(keys[indices], num_shards) for indices in partitions.values()],
            pa.binary(),
        ),
    }
    if counts is not None:
        packed = [pack(counts.take(indices, axis=1)) for indices in partitions.values()]
        columns["counts"] = pa.array(packed, pa.binary())
    return pa.record_batch(columns)


def _pack_keys(keys: np.ndarray, num_shards: int) -> bytes:
    return pack(np.diff((keys // num_shards).view(np.int64), prepend=0))


def unpack_keys(block: dict, num_shards: int) -> np.ndarray:
    return (
        np.cumsum(unpack(block["keys"])).view(np.uint64) * num_shards + block["shard"]
    )


def unpack_ngrams(block: dict, num_shards: int) -> np.ndarray:
    """Decode a block's n-grams in key order: bit-packed n-grams first, then hashed ones."""
    keys = unpack_keys(block, num_shards)
    hashed = unpack_hashes(block["grams"])
    ngrams = np.empty((len(hashed), len(keys) + hashed.shape[1]), np.uint64)
    for row in ngrams[::-1, : len(keys)]:
        np.bitwise_and(keys, NUM_CODES - 1, out=row)
        keys >>= _CODE_BITS
    ngrams[0, : len(keys)] -= 1
    ngrams[:, len(keys) :] = hashed
    return ngrams


def aggregate_counts(
    ngrams: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Sum ``counts`` per distinct n-gram and return one key-sorted block per shard."""
    keys = compute_ngram_keys(ngrams)
    order = np.argsort(keys)
    run_starts = find_run_starts(keys[order])
    unique_indices = order[run_starts]
    sums = np.zeros((len(counts), len(run_starts)), np.int64)
    run_ends = np.append(run_starts, len(keys))[1:] - 1
    for row in np.flatnonzero(counts.any(axis=1)):
        sums[row] = np.diff(np.cumsum(counts[row][order])[run_ends], prepend=0)
    keys, blocks = keys[unique_indices], []
    hashed_start = np.searchsorted(keys, _HASHED_FLAG)
    for shard, indices in partition_by_shard(keys, num_shards):
        split_index = np.searchsorted(indices, hashed_start)
        blocks.append(
            {
                "shard": shard,
                "keys": _pack_keys(keys[indices[:split_index]], num_shards),
                "grams": pack_hashes(
                    ngrams.take(unique_indices[indices[split_index:]], axis=1)
                ),
                "counts": pack(sums.take(indices, axis=1)),
            }
        )
    binary_fields = dict.fromkeys(["keys", "grams", "counts"], pa.binary())
    return pa.RecordBatch.from_pylist(
        blocks, pa.schema({"shard": pa.int32(), **binary_fields})
    )


def merge_blocks(blocks_df: DataFrame, num_shards: int) -> DataFrame:
    """Merge blocks into one per shard, summing the counts of identical n-grams."""

    def merge_shard(group: pa.Table) -> pa.Table:
        blocks = group.to_pylist()
        ngrams = np.hstack([unpack_ngrams(block, num_shards) for block in blocks])
        counts = np.hstack([unpack(block["counts"]) for block in blocks])
        return pa.table(aggregate_counts(ngrams, counts, num_shards))

    return (
        blocks_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_shard, NGRAM_BLOCKS_SCHEMA)
    )


def look_up(
    store_df: DataFrame, requests_df: DataFrame, num_shards: int, counts_per_key: int
) -> DataFrame:
    """Look up counts for the keys in ``requests_df``. Keys in ``store_df`` must be unique.

    Each task holds one shard in memory and streams that shard's requests. A response contains a
    ``found`` bitmap with one bit per requested key, and the counts of the matched keys.
    """

    def look_up_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # A trailing sentinel keeps lookups in bounds for keys larger than any in the shard.
        sentinel = np.uint64(2**64 - 1)
        zeros = np.zeros((counts_per_key, 1), np.uint8)
        shard, store_blocks = None, []
        for batch in batches:
            bitmaps, packed_counts = [], []
            for block in batch.to_pylist():
                if block["shard"] != shard:
                    shard = block["shard"]
                    store_blocks = [(np.array([sentinel]), zeros)]
                block_keys = unpack_keys(block, num_shards)
                if block["chunk"] is None:
                    store_blocks.append(
                        (block_keys, unpack(block["counts"], narrow=True))
                    )
                else:
                    if store_blocks:
                        (keys, counts), store_blocks = (
                            map(np.hstack, zip(*store_blocks)),
                            [],
                        )
                        order = np.argsort(keys, kind="stable")
                        keys = keys[order]
                    indices = np.searchsorted(keys, block_keys)
                    found = keys[indices] == block_keys
                    bitmaps.append(np.packbits(found).tobytes())
                    packed_counts.append(
                        pack(counts.take(order[indices.compress(found)], axis=1))
                    )
            responses = batch.select(["chunk", "shard"]).filter(
                batch["chunk"].is_valid()
            )
            responses = responses.append_column("found", pa.array(bitmaps, pa.binary()))
            yield responses.append_column(
                "counts", pa.array(packed_counts, pa.binary())
            )

    combined_df = store_df.unionByName(requests_df, allowMissingColumns=True)
    sorted_df = combined_df.repartitionById(num_shards, "shard").sortWithinPartitions(
        "shard", "chunk"
    )
    return sorted_df.mapInArrow(look_up_partition, _RESPONSES_SCHEMA)


def decode_response_counts(
    keys: np.ndarray, responses: pa.Table, num_shards: int, counts_per_key: int
) -> np.ndarray:
    """Decode the counts for the distinct ``keys`` requested by a chunk. Missing keys get zero."""
    order = np.argsort(keys, kind="stable")
    counts = np.zeros((counts_per_key, len(keys)), np.int64)
    responses_by_shard = {
        response["shard"]: response for response in responses.to_pylist()
    }
    for shard, indices in partition_by_shard(keys[order], num_shards):
        bitmap = np.frombuffer(responses_by_shard[shard]["found"], np.uint8)
        found_indices = order[
            indices.compress(np.unpackbits(bitmap, count=len(indices)).view(bool))
        ]
        for row, values in zip(counts, unpack(responses_by_shard[shard]["counts"])):
            row[found_indices] = values
    return counts
