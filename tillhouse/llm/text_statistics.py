"""Counts that expose short and repetitive texts, computed within each row by built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.expressions import let

_WHITESPACE = r"[\x20\x09-\x0D]+"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_NON_SYMBOLS = r"[^#*$%&|<>]+"
_WINDOW = 3
_START_BITS = 31


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(text, _WHITESPACE), "")


def with_text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add counts over each whole ``text``, replacing columns of the same names.

    - ``n_words``, and ``word_chars``: the code points in them.
    - ``n_symbols``: the characters ``#*$%&|<>``.
    - ``n_dup_lines``: lines with a word that equal an earlier line.
    - ``n_repeat_words``: words in a three-word window that the text has more than once.
    - ``base_failed``: too few words, or too many of them repeated.

    Each row is judged alone, so repeated rows and null ids stay. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))

    def counts(words: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(F.regexp_replace(text, _NON_SYMBOLS, "")),
            "n_dup_lines": let(
                lines, lambda each: F.size(each) - F.size(F.array_distinct(each))
            ),
            "n_repeat_words": F.when(
                F.size(words) > _WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    # The counts share one split of the text, and wait as a struct in the column of the first.
    together = docs.withColumn(names[0], let(split_words(text), counts))
    counted = together.withColumns({name: F.col(names[0])[name] for name in names})
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (F.col("n_words") < min_words) | too_repetitive
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together, so a long text costs n log n and not n squared.

    Numbers sort fastest, so only the windows that share a hash are then compared as text.
    """

    def window(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, _WINDOW))

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(window(start)), _START_BITS).bitwiseOR(start)

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND((1 << _START_BITS) - 1).cast("int")
        return F.struct(window(start).alias("window"), start.alias("start"))

    def words_covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, at: F.least(start - F.get(starts, at - 1), F.lit(_WINDOW)),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, more: total + more)

    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW + 1)
    suspects = _filter_duplicate_entries(
        F.transform(starts, hashed), lambda n: F.shiftright(n, _START_BITS)
    )
    repeated = _filter_duplicate_entries(
        F.transform(suspects, spelled), lambda entry: entry["window"]
    )
    return let(F.sort_array(repeated["start"]), words_covered)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The ``entries`` whose ``key``, by which they sort first, is not theirs alone."""

    def pick(ordered: Column, keys: Column) -> Column:
        def has_twin(_: Column, at: Column) -> Column:
            return F.get(keys, at).isin(F.get(keys, at - 1), F.get(keys, at + 1))

        return F.filter(ordered, has_twin)

    return let(
        F.sort_array(entries),
        lambda ordered: let(
            F.transform(ordered, key), lambda keys: pick(ordered, keys)
        ),
    )
