"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
labels and benchmark items. Every stage except the last returns the five ``documents`` columns, with
``n_chars`` recomputed for modified texts. Extra columns are dropped regardless of their names. All
stages accept a null id, language or source, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.documents import drop_rejected
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.perplexity_filter import classify_quality
from tillhouse.llm.queries import TOKENIZER, trusted_model
from tillhouse.llm.repeats import PASSAGE_BYTES, RepeatSearchConfig, remove_repeats
from tillhouse.llm.storage import stored_step
from tillhouse.llm.tokenization import read_tokenizer
from tillhouse.operators.frames import conform_to_schema
from tillhouse.sources.datasets import load_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

MIN_REPEAT_BYTES = PASSAGE_BYTES


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are blank, repetitive, or far above the trusted corpus in perplexity.

    Duplicate rows are kept or dropped together. Documents exactly at the threshold are kept.
    """
    docs = conform_to_schema(docs, DOCUMENTS_SCHEMA)
    return drop_rejected(docs, _classify_quality(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster and deduplicate identical rows.

    A document with no words forms its own cluster.
    """
    return drop_near_duplicates(conform_to_schema(docs, DOCUMENTS_SCHEMA))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of long repeated passages and drop documents left blank as a result.

    Text in duplicate rows counts as repeated. Null and empty texts pass through unchanged.
    """
    return _remove_repeated_spans(
        remove_repeats(
            conform_to_schema(docs, DOCUMENTS_SCHEMA),
            RepeatSearchConfig(MIN_REPEAT_BYTES),
        )
    )


def remove_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove spans matching benchmark items from the rest.

    Each row is evaluated independently. Null and empty texts pass through unchanged.
    """
    flagged_df = decontaminate(
        conform_to_schema(docs, DOCUMENTS_SCHEMA),
        load_table(spark, sf_dir, "benchmark"),
    )
    return _remove_repeated_spans(flagged_df.filter(~F.col("contaminated")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, returning segments with token ids and their CRC32.

    A null or empty text is encoded as a single end-of-text token.
    """
    segments_df = pack_documents(docs, read_tokenizer(TOKENIZER))
    return segments_df.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", remove_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet to the shared directory.

    Each output is deleted once the next is written, so at most two copies of the corpus are stored.
    """
    return _run_stages(spark, sf_dir, len(STAGES))


@stored_step
def _run_stages(spark: SparkSession, sf_dir: str, count: int) -> DataFrame:
    _, last_stage = STAGES[count - 1]
    if count == 1:
        return last_stage(spark, load_table(spark, sf_dir, "documents"), sf_dir)
    return last_stage(spark, _run_stages(spark, sf_dir, count - 1), sf_dir)


@stored_step
def _classify_quality(docs: DataFrame, sf_dir: str) -> DataFrame:
    return classify_quality(docs, trusted_model(docs.sparkSession, sf_dir))


def _remove_repeated_spans(docs: DataFrame) -> DataFrame:
    is_unchanged = F.size("spans") == 0
    cleaned_df = docs.withColumn("text", F.col("clean_text")).filter(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return conform_to_schema(
        cleaned_df.withColumn("n_chars", n_chars), DOCUMENTS_SCHEMA
    )
