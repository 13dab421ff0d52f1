"""Queries that run the text operators on a data directory and return one row per record or piece.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations``
(conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.chat import prefix_target_examples
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.documents import join_results, filter_by_ids, encode_utf8
from tillhouse.llm.kneser_ney import LanguageModel, train
from tillhouse.llm.line_frequency import remove_frequent_lines
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.minhash import MinHashConfig
from tillhouse.llm.near_duplicates import near_duplicate_groups
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.perplexity_filter import classify_quality
from tillhouse.llm.repeats import (
    PASSAGE_BYTES,
    RepeatSearchConfig,
    remove_repeats,
    count_repeated_bytes,
)
from tillhouse.llm.sharding import assign_shards, rebalance, record_size
from tillhouse.llm.text_statistics import with_text_statistics
from tillhouse.llm.tokenization import read_tokenizer
from tillhouse.llm.toxicity import score_toxicity, train_toxicity
from tillhouse.sources.datasets import load_table
from tillhouse.sources.workspace import scratch_folder

TOKENIZER = "word_bpe_49k.json"
SHARDS = 16


def trusted_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Train a language model on all documents labelled as high quality."""
    high_quality_df = load_table(spark, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return train(
        filter_by_ids(load_table(spark, data_dir, "documents"), high_quality_df)
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document statistics and whether enough remains after per-source boilerplate removal."""
    quality_df = remove_frequent_lines(
        with_text_statistics(load_table(spark, data_dir, "documents"))
    )
    return quality_df.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (F.col("kept") & ~F.col("base_failed")).alias("kept"),
        "n_removed_lines",
        "n_removed_words",
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each document's perplexity under the trusted model with its language's threshold."""
    docs = load_table(spark, data_dir, "documents")
    return classify_quality(docs, trusted_model(spark, data_dir)).drop("text_hash")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for model evaluation."""
    docs = load_table(spark, data_dir, "documents")
    model = train_toxicity(
        docs, load_table(spark, data_dir, "labels").filter(~_is_holdout())
    )
    return score_toxicity(docs, model).select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeats of at least 400 bytes, and hash the remaining text.

    A repeated passage of over fifty words can fall below that threshold and is then not removed.
    ``n_passage_bytes`` includes those passages by counting repeats of at least ``PASSAGE_BYTES``.
    """
    docs = load_table(spark, data_dir, "documents")
    n_bytes = F.length(encode_utf8("text")).cast("bigint")
    return join_results(
        remove_repeats(docs),
        count_repeated_bytes(docs, RepeatSearchConfig(PASSAGE_BYTES)),
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        F.zeroifnull("n_repeated").alias("n_passage_bytes"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = load_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, MinHashConfig(shingle_words=4)).drop("text_hash")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position (``slot``) in one of 16 shards of nearly equal byte size."""
    docs = load_table(spark, data_dir, "documents")
    slot_map = rebalance(docs, scratch_folder(spark), SHARDS)
    sized_df = docs.withColumns(
        {"size": record_size(), "text_crc32": F.crc32(encode_utf8("text"))}
    )
    return assign_shards(sized_df, slot_map).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(load_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    docs = load_table(spark, data_dir, "documents")
    return pack_documents(docs, read_tokenizer(TOKENIZER)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def training_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one formatted example per assistant reply, with its training target span."""
    return prefix_target_examples(load_table(spark, data_dir, "conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a hash of the matched item ids."""
    docs, benchmark_df = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontaminate(docs.select("doc_id", "text"), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def _is_holdout() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
