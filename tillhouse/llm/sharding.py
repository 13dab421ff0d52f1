"""Shard records through fixed virtual slots to limit data movement when rebalancing.

Each record hashes to a fixed slot, and a small versioned map assigns slots to shards. Rebalancing
measures slot sizes and updates that map. Records are processed only by built-in Spark functions;
planning needs just one size per slot.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import encode_utf8
from tillhouse.operators.frames import small_frame
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.files import FileSystem
from tillhouse.sources.staging import unique_name

_MAP_SCHEMA = "virtual_slot int, shard int, spread boolean"
_VERSION_PREFIX = "version="
# A shard's records are numbered in 2 ** _BAND_BITS bands, so no task sorts a whole shard.
_BAND_BITS = 10


@dataclass(frozen=True)
class SlotMap:
    """Versioned slot-to-shard mapping.

    ``shards[slot]`` is the slot's shard. Records in skewed (``spread``) slots are salted by id.
    """

    version: int
    shards: tuple[int, ...]
    spread: frozenset[int]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (slot, shard, slot in self.spread) for slot, shard in enumerate(self.shards)
        ]
        return small_frame(spark, rows, _MAP_SCHEMA)


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text``, plus one byte for a separator."""
    return F.length(encode_utf8("text")).cast("bigint") + 1


def load_slot_map(
    spark: SparkSession, path: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version from ``path``. Defaults to the latest, or ``None`` if none exists."""
    if version is None:
        names = (entry.name for entry in FileSystem(spark, path).entries(path))
        versions = [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]
        if not versions:
            return None
        version = max(versions)
    rows = sorted(
        spark.read.schema(_MAP_SCHEMA)
        .parquet(f"{path}/{_VERSION_PREFIX}{version}")
        .collect()
    )
    salted_slots = frozenset(row.virtual_slot for row in rows if row.spread)
    return SlotMap(version, tuple(row.shard for row in rows), salted_slots)


def rebalance(
    docs: DataFrame,
    path: str,
    n_shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Update the slot map at ``path`` to balance ``docs`` by byte size across ``n_shards`` shards.

    Slots are not moved while shard sizes differ by at most ``tolerance`` times the mean. A changed
    map is written as a new version, and earlier versions stay readable. ``slots`` applies only to
    the first version. Identical texts share a slot unless it exceeds the target shard size.
    """
    spark = docs.sparkSession
    previous_map = load_slot_map(spark, path) or SlotMap(
        0, (n_shards,) * slots, frozenset()
    )
    if not 0 < n_shards <= len(previous_map.shards):
        raise ValueError(
            f"{len(previous_map.shards)} slots cannot fill {n_shards} shards"
        )
    new_map, slot_sizes = previous_map, _bytes_per_slot(docs, previous_map)
    target_size = sum(slot_sizes) / n_shards
    if skewed_slots := {
        slot for slot, size in enumerate(slot_sizes) if size > target_size
    }:
        new_map = replace(new_map, spread=new_map.spread | skewed_slots)
        slot_sizes = _bytes_per_slot(docs, new_map)
    new_map = replace(
        new_map,
        shards=rebalance_slots(previous_map.shards, slot_sizes, n_shards, tolerance),
    )
    if new_map == previous_map:
        return previous_map
    new_map = replace(new_map, version=previous_map.version + 1)
    staging_path = f"{path}/_draft-{unique_name()}"
    new_map.table(spark).write.parquet(staging_path)
    FileSystem(spark, path).move(
        staging_path, f"{path}/{_VERSION_PREFIX}{new_map.version}"
    )
    return new_map


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, the zero-based row number within a shard.

    Rows are ordered by a hash of ``text`` and ``doc_id``, giving each shard a reproducible random
    order. All rows and other columns are preserved. Existing columns with the added names are
    overwritten. Duplicate rows get consecutive positions, null texts are treated as empty, and null
    ids are treated like any other id.
    """
    assigned_df = docs.drop("virtual_slot", "shard", "position").select(
        F.struct("*").alias("row"),
        _virtual_slot(slot_map).alias("virtual_slot"),
        F.xxhash64("text", "doc_id").alias("rank"),
    )
    assigned_df = assigned_df.join(
        F.broadcast(slot_map.table(docs.sparkSession)), "virtual_slot"
    )
    band = F.shiftright("rank", 64 - _BAND_BITS)
    numbered_df = running_totals(assigned_df, ["shard"], band, ["rank"], place=F.lit(1))
    return numbered_df.select(
        "row.*", "virtual_slot", "shard", (F.col("place") - 1).alias("position")
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, path: str) -> None:
    """Write a new Parquet table partitioned by shard, each file holding a range of positions."""
    sharded_df = assign_shards(docs, slot_map).repartitionByRange("shard", "position")
    sharded_df.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(path)


def rebalance_slots(
    assignments: Sequence[int],
    slot_sizes: Sequence[int],
    n_shards: int,
    tolerance: float,
) -> tuple[int, ...]:
    """Return each slot's shard after greedily balancing the load with few moves.

    Shard ids of ``n_shards`` or higher no longer exist, so their slots are reassigned.
    """
    # Empty slots add no load yet, so distribute unassigned ones round-robin for future records.
    assignments = [
        (
            slot % n_shards
            if assigned_shard >= n_shards and not slot_sizes[slot]
            else assigned_shard
        )
        for slot, assigned_shard in enumerate(assignments)
    ]
    loads = [0] * n_shards
    for assigned_shard, size in zip(assignments, slot_sizes):
        if assigned_shard < n_shards:
            loads[assigned_shard] += size
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    unassigned_slots = [
        slot
        for slot, assigned_shard in enumerate(assignments)
        if assigned_shard >= n_shards
    ]
    for slot in sorted(unassigned_slots, key=lambda slot: -slot_sizes[slot]):
        assignments[slot] = shard = load_heap[0][1]
        loads[shard] += slot_sizes[slot]
        heapq.heapreplace(load_heap, (loads[shard], shard))

    while (gap := max(loads) - min(loads)) > tolerance * sum(loads) / n_shards:
        source, target = loads.index(max(loads)), loads.index(min(loads))
        movable = [
            s
            for s, assigned_shard in enumerate(assignments)
            if assigned_shard == source and 0 < slot_sizes[s] < gap
        ]
        if not movable:
            break
        slot = min(movable, key=lambda slot: abs(2 * slot_sizes[slot] - gap))
        assignments[slot] = target
        loads[source] -= slot_sizes[slot]
        loads[target] += slot_sizes[slot]
    return tuple(assignments)


def _virtual_slot(slot_map: SlotMap) -> Column:
    text_hash = F.xxhash64(encode_utf8("text"))
    slots = F.lit(len(slot_map.shards))
    text_slot = F.pmod(text_hash, slots)
    salted_slot = F.pmod(F.xxhash64(text_hash, "doc_id"), slots)
    return (
        F.when(text_slot.isin(*slot_map.spread), salted_slot)
        .otherwise(text_slot)
        .cast("int")
    )


def _bytes_per_slot(docs: DataFrame, slot_map: SlotMap) -> list[int]:
    totals = dict(
        docs.groupBy(_virtual_slot(slot_map)).agg(F.sum(record_size())).collect()
    )
    return [totals.get(slot, 0) for slot in range(len(slot_map.shards))]
