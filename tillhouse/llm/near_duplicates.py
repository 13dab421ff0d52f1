"""Cluster near-duplicate documents without all-pairs comparison in large LSH buckets.

1. Documents with identical shingle sets are represented by the one with the smallest ID.
2. These are bucketed by circulant MinHash band, and each is compared with the most central document
   that shares a bucket with it. This connects even very large duplicate clusters in linear work.
3. Only documents in the same bucket but different components remain to be compared. Small buckets
   are paired directly. For large buckets, an exact prefix filter on the rarest shingles finds the
   pairs that could reach the threshold (Xiao et al., 2008), so no bucket is truncated.

Every edge is verified against the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import get_lengths, iter_text_chunks
from tillhouse.llm.documents import (
    KEY_COLUMNS,
    filter_by_ids,
    select_with_key,
    deduplicate_and_drop_rejected,
    encode_utf8,
)
from tillhouse.llm.minhash import (
    MinHashConfig,
    shingle_hashes,
    shingle_set,
    compute_signatures,
)
from tillhouse.llm.storage import (
    settle,
    checkpoint_with_count,
    checkpoint_with_metrics,
    stored_step,
)
from tillhouse.operators.graph import connected_components


@stored_step
def near_duplicate_groups(
    docs: DataFrame,
    sketch: MinHashConfig = MinHashConfig(),
    min_percent: int = 80,
    small_bucket: int = 16,
) -> DataFrame:
    """Return the key, ``n_shingles``, ``component_id`` and ``kept`` flag of each row of ``docs``.

    Documents are linked if their Jaccard similarity is at least ``min_percent``. ``component_id``
    is the smallest ID in the connected component, and the document with that ID is kept.
    ``small_bucket`` is the maximum bucket size for direct pairing; it only affects performance.

    Rows with no words or a null ID are never linked and are always kept. Duplicate rows get the same
    result. Different texts with the same ID are treated as one document, which can be linked through
    any of them. Other columns are ignored.
    """
    signatures = settle(compute_signatures(docs, sketch))
    valid_signatures = signatures.dropna(subset=["doc_id", "buckets"])
    unique_signatures = settle(
        valid_signatures.groupBy("set_digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
        )
    )
    representatives = unique_signatures.select(
        "set_digest", F.col("doc_id").alias("other")
    )
    exact_edges = _pairs_to_edges(valid_signatures.join(representatives, "set_digest"))

    members = settle(_shared_bucket_members(unique_signatures))
    texts = settle(
        filter_by_ids(select_with_key(docs), members).select(
            "doc_id", encode_utf8("text").alias("text")
        )
    )

    def build_verified_edges(pairs: DataFrame) -> DataFrame:
        return _pairs_to_edges(
            _verify_pairs(pairs, texts, sketch.shingle_words, min_percent)
        )

    components = connected_components(
        settle(build_verified_edges(_pair_with_centres(members)).union(exact_edges))
    )
    entries = _unresolved_bucket_entries(
        members, components, texts, sketch, min_percent, small_bucket
    )
    new_edges, num_new_edges = checkpoint_with_count(
        build_verified_edges(settle(_cross_group_candidates(entries, min_percent)))
    )
    if num_new_edges:
        components = connected_components(
            new_edges.union(components.select("root", "node"))
        )
    return _with_component(signatures, components).select(
        *KEY_COLUMNS,
        "n_shingles",
        "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, sketch: MinHashConfig = MinHashConfig(), min_percent: int = 80
) -> DataFrame:
    """Keep one document per group found by :func:`near_duplicate_groups`, with all its columns.

    Rows with the same ID and text are deduplicated.
    """
    return deduplicate_and_drop_rejected(
        docs, near_duplicate_groups(docs, sketch, min_percent)
    )


def _shared_bucket_members(signatures: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one document, along with the bucket ``size``.

    A document's ``centrality`` is the total size of its shared buckets.
    """
    members = signatures.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    sizes = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    return members.join(settle(sizes), "bucket").withColumn("centrality", centrality)


def _pair_with_centres(members: DataFrame) -> DataFrame:
    most_central = F.min(F.struct(-F.col("centrality"), "doc_id")).alias("centre")
    centres = settle(members.groupBy("bucket").agg(most_central))
    doc_centres = (
        members.join(centres, "bucket")
        .groupBy("doc_id")
        .agg(F.min("centre").alias("centre"))
    )
    return doc_centres.select("doc_id", F.col("centre.doc_id").alias("other")).filter(
        "doc_id != other"
    )


def _unresolved_bucket_entries(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    sketch: MinHashConfig,
    min_percent: int,
    small_bucket: int,
) -> DataFrame:
    """Return members of buckets spanning multiple components, re-bucketing large ones by shingle.

    ``room`` is an upper bound on the number of shingles a document can share with a candidate whose
    first common bucket is this one.
    """
    assigned_members = settle(_with_component(members, components))
    spans_components = F.min("component_id") != F.max("component_id")
    mixed_buckets = (
        assigned_members.groupBy("bucket")
        .agg(spans_components.alias("mixed"))
        .filter("mixed")
    )
    is_large = F.col("size") > small_bucket
    unresolved, metrics = checkpoint_with_metrics(
        assigned_members.join(settle(mixed_buckets), "bucket", "semi"),
        crowded=F.count_if(is_large),
    )
    columns = ("bucket", "doc_id", "component_id", "n_shingles", "room")
    entries = (
        unresolved.filter(~is_large)
        .withColumn("room", F.col("n_shingles"))
        .select(*columns)
    )
    if not metrics["crowded"]:
        return entries
    large_bucket_docs = (
        unresolved.filter(is_large).select("doc_id", "component_id").distinct()
    )
    prefix_entries = _rarest_shingles(
        texts.join(large_bucket_docs, "doc_id"), sketch.shingle_words, min_percent
    )
    return entries.union(settle(prefix_entries.select(*columns)))


def _rarest_shingles(texts: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Select enough of each text's rarest shingles that any two similar texts must share one."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, chunk_texts in iter_text_chunks(batches):
            shingle_sets = list(shingle_hashes(chunk_texts, width))
            sizes = get_lengths(shingle_sets)
            doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(doc_indices)
                        for name in (*KEY_COLUMNS, "component_id")
                    },
                    "n_shingles": sizes[doc_indices],
                    "bucket": np.concatenate(shingle_sets).view(np.int64),
                }
            )

    shingles = select_with_key(texts.distinct(), "component_id").mapInArrow(
        explode_shingles,
        "doc_id bigint, text_hash bigint, component_id bigint, n_shingles bigint, bucket bigint",
    )
    shingles = settle(shingles)
    shared_counts = settle(shingles.groupBy("bucket").count().filter("count > 1"))
    frequency_window = Window.partitionBy(*KEY_COLUMNS).orderBy(
        F.desc("count"), "bucket"
    )
    ranked = shingles.join(shared_counts, "bucket").withColumn(
        "room", F.rank().over(frequency_window)
    )
    return ranked.filter(
        100 * F.col("room").cast("bigint") >= min_percent * F.col("n_shingles")
    )


def _cross_group_candidates(entries: DataFrame, min_percent: int) -> DataFrame:
    """Return pairs from different components that share a bucket and could reach the threshold.

    Members of a bucket's largest component are never joined with each other.
    """

    def can_reach_threshold(
        max_overlap: Column, size: Column, other_size: Column
    ) -> Column:
        return (100 + min_percent) * max_overlap >= min_percent * (size + other_size)

    component_sizes = entries.groupBy("bucket", "component_id").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component_id"))["component_id"].alias("largest"),
        F.count("*").alias("groups"),
    )
    mixed_entries = settle(
        entries.join(settle(bucket_stats.filter("groups > 1")), "bucket")
    )
    in_largest = F.col("component_id") == F.col("largest")
    size = F.col("n_shingles")
    entry = F.struct("n_shingles", "doc_id", "component_id", "room")
    smaller_docs = mixed_entries.filter(
        can_reach_threshold(F.col("room"), size, size)
    ).select("bucket", in_largest.alias("inside"), entry.alias("a"))
    join_flags = F.when(in_largest, F.array(F.lit(False))).otherwise(
        F.array(F.lit(False), F.lit(True))
    )
    larger_docs = mixed_entries.select(
        "bucket", F.explode(join_flags).alias("inside"), entry.alias("b")
    )
    a, b = F.col("a"), F.col("b")
    max_overlap = F.least(a.room, b.room)
    return (
        larger_docs.join(smaller_docs, ["bucket", "inside"])
        .filter((a < b) & (a.component_id != b.component_id))
        .filter(can_reach_threshold(max_overlap, a.n_shingles, b.n_shingles))
        .select(b.doc_id.alias("doc_id"), a.doc_id.alias("other"))
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the ``pairs`` whose exact shingle Jaccard similarity is at least ``min_percent``."""

    @F.arrow_udf("boolean")
    def is_similar(texts: pa.Array, other_texts: pa.Array) -> pa.Array:
        matches = []
        cached_text = None
        other_shingles = set()
        for text, other_text in zip(texts, other_texts):
            if other_text != cached_text:
                cached_text = other_text
                other_shingles = shingle_set(other_text.as_py(), width)
            shingles = shingle_set(text.as_py(), width)
            overlap = len(shingles & other_shingles)
            matches.append(
                100 * overlap
                >= min_percent * (len(shingles) + len(other_shingles) - overlap)
                > 0
            )
        return pa.array(matches, pa.bool_())

    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("other", "other_text"), "other"
    )
    return text_pairs.filter(is_similar.asNondeterministic()("text", "other_text"))


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.filter("doc_id != other").select(
        F.least("doc_id", "other").alias("low"),
        F.greatest("doc_id", "other").alias("high"),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "doc_id")).drop("root")
