r"""Expand conversations into one training example per assistant reply.

Turns are rendered as ``<|im_start|>role\ntext<|im_end|>\n``. To prevent special token injection,
a backslash is inserted wherever ``<`` and ``|`` are separated by zero or more backslashes. All
other text is unchanged, and removing the inserted backslash restores the original.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import let

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT = "assistant"

_ROLE_NEWLINE_TOKEN = "<|line|>"
_EXAMPLES_PER_TASK = 64


def prefix_target_examples(
    conversations: DataFrame, train_on_end: bool = True, keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per assistant turn, with the conversation through that turn as ``text``.

    The loss mask is the zero-based character range ``[loss_start, loss_end)``, covering the reply
    and, with ``train_on_end``, its end token. Also returns ``conv_id``, the example's ``n_turns``,
    and ``is_whole`` if it spans the full conversation. With ``keep_unanswered``, a conversation
    that does not end in a reply gets a final example with an empty mask, so that no turn is lost.

    Each input row is a turn, including duplicates. Turns are sorted by ``turn`` (nulls last), then
    by ``role`` and ``text`` (nulls treated as empty). Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored. Output size is quadratic in conversation length, so
    the examples of a long conversation are distributed across tasks.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
    turns = F.col("turns")

    def is_example_end(turn_count: Column) -> Column:
        keep_last_turn = F.lit(keep_unanswered) & (turn_count == F.size(turns))
        return (turns[turn_count - 1]["role"] == ASSISTANT) | keep_last_turn

    rendered = (
        conversations.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "conv_id",
            F.transform(turns, _render_turn).alias("parts"),
            F.filter(F.sequence(F.lit(1), F.size(turns)), is_example_end).alias("ends"),
        )
    )
    examples = _split_and_repartition(rendered).select(
        "conv_id", "parts", F.explode("ends").alias("n_turns")
    )
    last_turn = F.element_at("parts", F.col("n_turns"))
    header = f"{TURN_START}{ASSISTANT}\n"
    formatted = examples.select(
        "conv_id",
        F.col("n_turns").cast("bigint"),
        (F.col("n_turns") == F.size("parts")).alias("is_whole"),
        F.concat_ws("", F.slice("parts", 1, F.col("n_turns"))).alias("text"),
        F.when(last_turn.startswith(header), F.length(last_turn) - len(header)).alias(
            "tail"
        ),
    )
    text_length = F.length("text").cast("bigint")
    ignored_suffix = "\n" if train_on_end else f"{TURN_END}\n"
    loss_mask = {
        "loss_start": text_length - F.coalesce("tail", F.lit(len(ignored_suffix))),
        "loss_end": text_length - len(ignored_suffix),
    }
    return formatted.withColumns(loss_mask).drop("tail")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into the ``role`` and unescaped ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        return let(
            F.split(turn, "\n", 2),
            lambda parts: F.struct(
                unescape(
                    F.replace(parts[0], F.lit(_ROLE_NEWLINE_TOKEN), F.lit("\n"))
                ).alias("role"),
                unescape(F.substring_index(parts[1], TURN_END, 1)).alias("text"),
            ),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_START)), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text selected by an example's loss mask."""
    start = F.col("loss_start")
    end = F.col("loss_end")
    return unescape(F.col("text").substr(start + 1, end - start))


def compute_conversation_digests(examples: DataFrame) -> DataFrame:
    """Compute counts and checksums for auditing ``examples`` against their source conversations.

    ``turns_sha256`` hashes the role and text of every turn in the full conversation, each followed
    by a newline. ``loss_chars`` and ``loss_sha256`` cover all trainable text, in order.
    """
    lines = F.transform(
        parse_turns(F.col("text")),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed = examples.select(
        "conv_id",
        F.struct("n_turns", trainable_text().alias("text")).alias("reply"),
        F.length("text").alias("chars"),
        F.when(F.col("is_whole"), lines).alias("lines"),
    )
    digest = F.when(F.col("lines").isNotNull(), F.sha2(F.concat_ws("", "lines"), 256))
    aggregated = parsed.groupBy("conv_id").agg(
        F.max(F.array_size("lines")).cast("bigint").alias("n_turns"),
        F.max(digest).alias("turns_sha256"),
        F.concat_ws("", F.sort_array(F.collect_list("reply"))["text"]).alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return aggregated.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _render_turn(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ROLE_NEWLINE_TOKEN))
    return F.concat(
        F.lit(TURN_START),
        role,
        F.lit("\n"),
        escape(turn["text"]),
        F.lit(f"{TURN_END}\n"),
    )


def _split_and_repartition(rendered: DataFrame) -> DataFrame:
    """Split the ``ends`` of long conversations into chunks and repartition them to reduce skew."""
    is_long = F.size("ends") > _EXAMPLES_PER_TASK
    chunk_starts = F.sequence(F.lit(1), F.size("ends"), F.lit(_EXAMPLES_PER_TASK))
    chunks = (
        rendered.filter(is_long)
        .withColumn("first", F.explode(chunk_starts))
        .repartition("conv_id", "first")
        .withColumn("ends", F.slice("ends", F.col("first"), _EXAMPLES_PER_TASK))
    )
    return rendered.filter(~is_long).union(chunks.drop("first"))
