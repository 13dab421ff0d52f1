"""Removing the lines that a host repeats across its documents: menus, notices and signatures.

Only built-in functions are used. Lines are counted by hash with partial aggregation, and every
join reads stored tables, so adaptive execution can split a line that most documents have.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import let, named
from tillhouse.llm.storage import settle
from tillhouse.llm.text_statistics import split_words


@dataclass(frozen=True)
class LineLimits:
    """When a line is boilerplate on a host, and when a document is depleted without such lines.

    A line is removed if it is in more than ``max_documents`` of the host's documents, or in more
    than ``max_share`` of them and at least ``min_documents``. A document that lost a line is
    rejected if it lost more than ``max_loss`` of its words or has fewer than ``min_words_left``.
    """

    max_documents: int = 200
    max_share: float = 0.01
    min_documents: int = 5
    max_loss: float = 0.5
    min_words_left: int = 20


def remove_frequent_lines(
    docs: DataFrame, host: str = "source", limits: LineLimits = LineLimits()
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines``, ``n_removed_words`` and the verdict ``kept``.

    Lines are compared in lower case, with all numbers alike and without spaces and punctuation.
    One without letters or digits is never removed. A count that equals a limit is within it.

    Every row is returned, with its other columns; namesakes of the added ones are replaced.
    Repeated rows count as one document. Null is a host and an id like any other. A null or empty
    text has no lines to lose and is kept as it is.
    """
    host_hash = F.xxhash64(named(host))
    document = F.struct("doc_id", F.xxhash64(host_hash, "text").alias("content"))
    lines = settle(_hashed_lines(docs, document, host_hash))
    losses = (
        lines.join(
            settle(_frequent_lines(lines, limits)), ["host", "line_hash"], "semi"
        )
        .groupBy("document")
        .agg(F.sort_array(F.collect_set(F.struct("line_no", "words"))).alias("lines"))
    )
    added = ("clean_text", "n_removed_lines", "n_removed_words", "kept")
    # Words are counted before the join, so texts are shuffled only if the caller reads them.
    sized = docs.drop(*added).select(
        F.struct("*").alias("row"),
        document.alias("document"),
        F.size(split_words(F.col("text"))).alias("words"),
    )
    lost = F.aggregate("lines.words", F.lit(0), lambda a, b: a + b)
    removed = F.col("lines.line_no")
    depleted = (lost > limits.max_loss * F.col("words")) | (
        F.col("words") - lost < limits.min_words_left
    )
    judged = sized.join(losses, "document", "left").select(
        "row",
        _remove_lines(F.col("row.text"), removed).alias("clean_text"),
        F.zeroifnull(F.array_size(removed)).cast("bigint").alias("n_removed_lines"),
        F.zeroifnull(lost).cast("bigint").alias("n_removed_words"),
        F.coalesce(~depleted, F.lit(True)).alias("kept"),
    )
    return judged.select("row.*", *added)


def normalized_line(line: Column) -> Column:
    letters_and_digits = F.regexp_replace(F.lower(line), r"[^\p{L}\p{M}\p{N}]+", "")
    return F.regexp_replace(letters_and_digits, r"\p{N}+", "0")


def _hashed_lines(docs: DataFrame, document: Column, host: Column) -> DataFrame:
    lines = docs.select(
        document.alias("document"),
        host.alias("host"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    content = F.explode(F.array_remove(F.array(normalized_line(F.col("line"))), ""))
    return lines.withColumn("content", content).select(
        "document",
        "host",
        "line_no",
        F.xxhash64("content").alias("line_hash"),
        F.size(split_words(F.col("line"))).alias("words"),
    )


def _frequent_lines(lines: DataFrame, limits: LineLimits) -> DataFrame:
    documents = F.col("documents")
    hosts = settle(
        lines.groupBy("host").agg(F.count_distinct("document").alias("of_host"))
    )
    recurring = (
        lines.groupBy("host", "line_hash")
        .agg(F.count_distinct("document").alias("documents"))
        .filter(
            (documents >= limits.min_documents) | (documents > limits.max_documents)
        )
    )
    allowed = F.least(F.lit(limits.max_documents), limits.max_share * F.col("of_host"))
    return (
        recurring.join(hosts, "host")
        .filter(documents > allowed)
        .select("host", "line_hash")
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def between_removed(lines: Column) -> Column:
        after = F.array_prepend(line_numbers, -1)
        before = F.array_append(line_numbers, F.size(lines))
        runs = F.zip_with(after, before, lambda a, b: F.slice(lines, a + 2, b - a - 1))
        return F.array_join(F.flatten(runs), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), between_removed)
    )
