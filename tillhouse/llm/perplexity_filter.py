"""Filter documents whose perplexity is far higher than that of a trusted reference corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.kneser_ney import LanguageModel, perplexities
from tillhouse.llm.storage import settle
from tillhouse.operators.frames import null_safe_join

# Quantiles are computed from a histogram of all trusted texts, with log-scale bins 0.1% apart.
_STEPS_PER_NAT = 1000
_TEXT_KEY = ["lang", "text_hash"]


def classify_quality(
    docs: DataFrame,
    model: LanguageModel,
    quantiles: tuple[float, float] = (0.25, 0.75),
    iqr_multiplier: float = 4.0,
    max_loop_ratio: float = 0.5,
) -> DataFrame:
    """Return the :func:`perplexities` of ``docs`` with ``tier``, ``max_perplexity`` and ``kept``.

    The two ``quantiles`` are computed per language over distinct trusted texts, each scored by the
    model it was held out from. A document's result is therefore independent of the other rows of
    ``docs``, even if many are low quality or duplicates. The quantiles split documents into head,
    middle and tail tiers. In log space, the threshold is the upper quantile plus ``iqr_multiplier``
    times the interquantile range. A clean corpus thus loses almost nothing, while a multiplier of
    zero rejects the whole tail.

    A text that loops on a common word scores like that word, however unlike prose it is. A document
    is therefore also rejected if its fraction of looping words exceeds ``max_loop_ratio``; a value
    of 1 disables this check.

    Thresholds are inclusive. Texts without words are rejected. Texts in a language without a model
    cannot be scored and are kept. A language whose trusted texts all trained the same model has no
    threshold or tiers. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    perplexity_bin = F.ceil(F.log("perplexity") * _STEPS_PER_NAT)
    scores_df = perplexities(model, docs).withColumn("step", perplexity_bin)
    trusted_df = _trusted_perplexities(model, scores_df).withColumn(
        "step", perplexity_bin
    )
    # Safe to broadcast: only languages with a model have perplexities, and their number is bounded.
    quantiles_df = F.broadcast(settle(_quantile_steps(trusted_df, *quantiles)))
    threshold = F.col("upper") + iqr_multiplier * (F.col("upper") - F.col("lower"))
    tier = (
        F.when(F.col("step") <= F.col("lower"), "head")
        .when(F.col("step") <= F.col("upper"), "middle")
        .when(F.col("step") > F.col("upper"), "tail")
    )
    passes_threshold = F.coalesce(F.col("step") <= threshold, F.col("n_words") > 0)
    is_repetitive = F.col("step").isNotNull() & (
        F.col("n_looping") > max_loop_ratio * F.col("n_words")
    )
    quality_columns = {
        "tier": tier,
        "max_perplexity": F.exp(threshold / _STEPS_PER_NAT),
        "kept": passes_threshold & ~is_repetitive,
    }
    classified_df = null_safe_join(
        scores_df, quantiles_df, ["lang"], "left"
    ).withColumns(quality_columns)
    return classified_df.drop("step", "lower", "upper")


def _trusted_perplexities(model: LanguageModel, scores_df: DataFrame) -> DataFrame:
    """Return each distinct trusted text's perplexity, scoring only those not in ``scores_df``."""
    scored_df = scores_df.select(*_TEXT_KEY, "n_words", "perplexity").dropDuplicates(
        _TEXT_KEY
    )
    trusted_df = settle(
        null_safe_join(
            model.trusted.select(*_TEXT_KEY).distinct(), scored_df, _TEXT_KEY, "left"
        )
    )
    missing_keys_df = trusted_df.filter(F.col("n_words").isNull()).select(*_TEXT_KEY)
    if missing_keys_df.isEmpty():
        return trusted_df
    unscored_df = settle(
        null_safe_join(
            model.trusted, missing_keys_df, _TEXT_KEY, "inner"
        ).dropDuplicates(_TEXT_KEY)
    )
    return trusted_df.dropna(subset="n_words").union(
        perplexities(model, unscored_df).select(trusted_df.columns)
    )


def _quantile_steps(scores_df: DataFrame, lower: float, upper: float) -> DataFrame:
    def exact_percentile(quantile: float) -> Column:
        return F.expr(f"percentile_disc({quantile:f}) WITHIN GROUP (ORDER BY step)")

    by_language = scores_df.dropna(subset="step").groupBy("lang")
    return by_language.agg(
        exact_percentile(lower).alias("lower"), exact_percentile(upper).alias("upper")
    )
